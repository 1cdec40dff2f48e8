-- uses: negative_price_event_table
SELECT region, resolution, event_id,
  avg_actual_grid_load, avg_actual_wind_generation, avg_actual_solar_generation,
  avg_actual_wind_solar_generation, avg_actual_residual_load, min_actual_residual_load,
  avg_actual_wind_solar_load_ratio, avg_actual_solar_share_of_wind_solar, avg_actual_wind_share_of_wind_solar,
  avg_forecasted_grid_load, avg_forecasted_wind_generation, avg_forecasted_solar_generation,
  avg_forecasted_wind_solar_generation, avg_forecasted_residual_load, min_forecasted_residual_load,
  avg_forecasted_wind_solar_load_ratio, avg_forecasted_solar_share_of_wind_solar,
  avg_forecasted_wind_share_of_wind_solar
FROM negative_price_event_table
