-- uses: hourly_system_features
SELECT region, calendar_type, count(*) AS total_hours,
  count(*) FILTER (WHERE day_ahead_price < 0) AS negative_price_hours,
  100.0 * count(*) FILTER (WHERE day_ahead_price < 0) / count(*) AS negative_price_share_pct
FROM (
  SELECT *, CASE WHEN is_holiday_de_lu THEN 'holiday' WHEN is_weekend THEN 'weekend' ELSE 'weekday' END AS calendar_type
  FROM hourly_system_features
  WHERE day_ahead_price IS NOT NULL
) AS h
GROUP BY region, calendar_type
