-- uses: hourly_calendar_features, residual_load, renewable_shares
SELECT h.region, h.resolution, h.observation_timestamp,
  h.day_ahead_price, h.actual_grid_load, h.actual_offshore_wind_generation, h.actual_onshore_wind_generation,
  h.actual_solar_generation, h.forecasted_grid_load, h.forecasted_offshore_wind_generation,
  h.forecasted_onshore_wind_generation, h.forecasted_solar_generation,
  h.local_timestamp, h.local_date, h.local_hour, h.day_of_week, h.calendar_week, h.month, h.year,
  h.is_weekend, h.day_night, h.season, h.is_holiday_de_lu, h.holiday_name,
  r.actual_wind_generation, r.actual_wind_solar_generation, r.actual_residual_load,
  r.forecasted_wind_generation, r.forecasted_wind_solar_generation, r.forecasted_residual_load,
  s.actual_wind_solar_load_ratio, s.actual_solar_share_of_wind_solar, s.actual_wind_share_of_wind_solar,
  s.forecasted_wind_solar_load_ratio, s.forecasted_solar_share_of_wind_solar, s.forecasted_wind_share_of_wind_solar,
  CAST(h.actual_grid_load - h.forecasted_grid_load AS DECIMAL(38,6)) AS forecast_error_grid_load,
  CAST(abs(h.actual_grid_load - h.forecasted_grid_load) AS DECIMAL(38,6)) AS abs_forecast_error_grid_load,
  CAST(r.actual_wind_generation - r.forecasted_wind_generation AS DECIMAL(38,6)) AS forecast_error_wind_generation,
  CAST(abs(r.actual_wind_generation - r.forecasted_wind_generation) AS DECIMAL(38,6)) AS abs_forecast_error_wind_generation,
  CAST(h.actual_solar_generation - h.forecasted_solar_generation AS DECIMAL(38,6)) AS forecast_error_solar_generation,
  CAST(abs(h.actual_solar_generation - h.forecasted_solar_generation) AS DECIMAL(38,6)) AS abs_forecast_error_solar_generation,
  CAST(r.actual_residual_load - r.forecasted_residual_load AS DECIMAL(38,6)) AS forecast_error_residual_load,
  CAST(abs(r.actual_residual_load - r.forecasted_residual_load) AS DECIMAL(38,6)) AS abs_forecast_error_residual_load
FROM hourly_calendar_features AS h
JOIN residual_load AS r USING (region, resolution, observation_timestamp)
JOIN renewable_shares AS s USING (region, resolution, observation_timestamp)
