-- uses: calendar_features, holiday_flags
SELECT c.*, COALESCE(f.is_holiday_de_lu, FALSE) AS is_holiday_de_lu, f.holiday_name
FROM calendar_features AS c
LEFT JOIN holiday_flags AS f ON f.holiday_date = c.local_date
