-- uses: residual_load, hourly_market_features
SELECT r.region, r.resolution, r.observation_timestamp,
  CAST(r.actual_wind_solar_generation AS DOUBLE) / NULLIF(CAST(m.actual_grid_load AS DOUBLE), 0) AS actual_wind_solar_load_ratio,
  CAST(m.actual_solar_generation AS DOUBLE) / NULLIF(CAST(r.actual_wind_solar_generation AS DOUBLE), 0) AS actual_solar_share_of_wind_solar,
  CAST(r.actual_wind_generation AS DOUBLE) / NULLIF(CAST(r.actual_wind_solar_generation AS DOUBLE), 0) AS actual_wind_share_of_wind_solar,
  CAST(r.forecasted_wind_solar_generation AS DOUBLE) / NULLIF(CAST(m.forecasted_grid_load AS DOUBLE), 0) AS forecasted_wind_solar_load_ratio,
  CAST(m.forecasted_solar_generation AS DOUBLE) / NULLIF(CAST(r.forecasted_wind_solar_generation AS DOUBLE), 0) AS forecasted_solar_share_of_wind_solar,
  CAST(r.forecasted_wind_generation AS DOUBLE) / NULLIF(CAST(r.forecasted_wind_solar_generation AS DOUBLE), 0) AS forecasted_wind_share_of_wind_solar
FROM residual_load AS r
JOIN hourly_market_features AS m USING (region, resolution, observation_timestamp)
