SELECT *, row_number() OVER () AS file_order FROM holiday_csv
