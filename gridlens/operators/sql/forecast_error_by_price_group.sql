-- uses: hourly_system_features
SELECT region, price_group, count(*) AS hour_count,
  CAST(avg(forecast_error_grid_load) AS DOUBLE) AS avg_forecast_error_grid_load,
  CAST(avg(abs_forecast_error_grid_load) AS DOUBLE) AS mae_forecast_error_grid_load,
  CAST(avg(forecast_error_wind_generation) AS DOUBLE) AS avg_forecast_error_wind_generation,
  CAST(avg(abs_forecast_error_wind_generation) AS DOUBLE) AS mae_forecast_error_wind_generation,
  CAST(avg(forecast_error_solar_generation) AS DOUBLE) AS avg_forecast_error_solar_generation,
  CAST(avg(abs_forecast_error_solar_generation) AS DOUBLE) AS mae_forecast_error_solar_generation,
  CAST(avg(forecast_error_residual_load) AS DOUBLE) AS avg_forecast_error_residual_load,
  CAST(avg(abs_forecast_error_residual_load) AS DOUBLE) AS mae_forecast_error_residual_load
FROM (
  SELECT *, CASE WHEN day_ahead_price < 0 THEN 'negative_price' ELSE 'non_negative_price' END AS price_group
  FROM hourly_system_features WHERE day_ahead_price IS NOT NULL
) AS h
GROUP BY region, price_group
