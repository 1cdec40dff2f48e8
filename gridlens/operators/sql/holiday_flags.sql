SELECT holiday_date,
  bool_or(is_nationwide) AS is_holiday_de_lu,
  string_agg(DISTINCT holiday_name, ', ' ORDER BY holiday_name) AS holiday_name
FROM holidays
WHERE region IN ('DE', 'LU')
GROUP BY holiday_date
