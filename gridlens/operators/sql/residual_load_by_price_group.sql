-- uses: hourly_system_features
SELECT region, observation_timestamp,
  CASE WHEN day_ahead_price < 0 THEN 'negative_price' ELSE 'non_negative_price' END AS price_group,
  forecasted_residual_load
FROM hourly_system_features
WHERE day_ahead_price IS NOT NULL AND forecasted_residual_load IS NOT NULL
