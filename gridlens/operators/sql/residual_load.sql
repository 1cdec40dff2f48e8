-- uses: hourly_market_features
SELECT region, resolution, observation_timestamp,
  CAST(actual_onshore_wind_generation + actual_offshore_wind_generation AS DECIMAL(38,6)) AS actual_wind_generation,
  CAST(actual_onshore_wind_generation + actual_offshore_wind_generation + actual_solar_generation AS DECIMAL(38,6)) AS actual_wind_solar_generation,
  CAST(actual_grid_load - actual_onshore_wind_generation - actual_offshore_wind_generation - actual_solar_generation AS DECIMAL(38,6)) AS actual_residual_load,
  CAST(forecasted_onshore_wind_generation + forecasted_offshore_wind_generation AS DECIMAL(38,6)) AS forecasted_wind_generation,
  CAST(forecasted_onshore_wind_generation + forecasted_offshore_wind_generation + forecasted_solar_generation AS DECIMAL(38,6)) AS forecasted_wind_solar_generation,
  CAST(forecasted_grid_load - forecasted_onshore_wind_generation - forecasted_offshore_wind_generation - forecasted_solar_generation AS DECIMAL(38,6)) AS forecasted_residual_load
FROM hourly_market_features
