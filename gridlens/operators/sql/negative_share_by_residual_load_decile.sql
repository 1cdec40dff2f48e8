-- uses: hourly_system_features
SELECT region, CAST(residual_load_decile AS INTEGER) AS residual_load_decile, count(*) AS total_hours,
  count(*) FILTER (WHERE day_ahead_price < 0) AS negative_price_hours,
  100.0 * count(*) FILTER (WHERE day_ahead_price < 0) / count(*) AS negative_price_share_pct
FROM (
  SELECT *, ntile(10) OVER (PARTITION BY region ORDER BY forecasted_residual_load, observation_timestamp) AS residual_load_decile
  FROM hourly_system_features
  WHERE day_ahead_price IS NOT NULL AND forecasted_residual_load IS NOT NULL
) AS d
GROUP BY region, residual_load_decile
