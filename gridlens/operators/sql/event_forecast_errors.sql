-- uses: negative_price_event_table
SELECT region, resolution, event_id,
  avg_forecast_error_grid_load, mae_forecast_error_grid_load, max_abs_forecast_error_grid_load,
  avg_forecast_error_wind_generation, mae_forecast_error_wind_generation, max_abs_forecast_error_wind_generation,
  avg_forecast_error_solar_generation, mae_forecast_error_solar_generation, max_abs_forecast_error_solar_generation,
  avg_forecast_error_residual_load, mae_forecast_error_residual_load, max_abs_forecast_error_residual_load
FROM negative_price_event_table
