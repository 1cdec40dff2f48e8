-- uses: negative_price_event_feature_hours
SELECT region, resolution, CAST(event_id AS BIGINT) AS event_id,
  min(observation_timestamp) AS event_start_utc,
  max(observation_timestamp) AS event_last_hour_utc,
  max(observation_timestamp) + INTERVAL 1 HOUR AS event_end_utc_exclusive,
  max(local_timestamp) FILTER (WHERE event_hour_index = 1) AS event_start_local,
  arg_max(local_timestamp, observation_timestamp) AS event_last_hour_local,
  arg_max(local_timestamp, observation_timestamp) + INTERVAL 1 HOUR AS event_end_local_exclusive,
  count(*) AS duration_hours,
  max(year) FILTER (WHERE event_hour_index = 1) AS start_year,
  max(month) FILTER (WHERE event_hour_index = 1) AS start_month,
  max(calendar_week) FILTER (WHERE event_hour_index = 1) AS start_calendar_week,
  max(season) FILTER (WHERE event_hour_index = 1) AS start_season,
  max(day_of_week) FILTER (WHERE event_hour_index = 1) AS start_day_of_week,
  max(local_hour) FILTER (WHERE event_hour_index = 1) AS start_local_hour,
  bool_or(is_weekend) AS contains_weekend,
  bool_or(is_holiday_de_lu) AS contains_holiday,
  CAST(sum(day_ahead_price) AS DOUBLE) / count(day_ahead_price) AS avg_day_ahead_price,
  min(day_ahead_price) AS min_day_ahead_price,
  max(day_ahead_price) AS max_day_ahead_price,
  CAST(sum(day_ahead_price) AS DECIMAL(38,6)) AS price_integral_eur_per_mwh_hour,
  CAST(avg(actual_grid_load) AS DOUBLE) AS avg_actual_grid_load,
  CAST(avg(actual_wind_generation) AS DOUBLE) AS avg_actual_wind_generation,
  CAST(avg(actual_solar_generation) AS DOUBLE) AS avg_actual_solar_generation,
  CAST(avg(actual_wind_solar_generation) AS DOUBLE) AS avg_actual_wind_solar_generation,
  CAST(avg(actual_residual_load) AS DOUBLE) AS avg_actual_residual_load,
  CAST(min(actual_residual_load) AS DECIMAL(38,6)) AS min_actual_residual_load,
  avg(actual_wind_solar_load_ratio) AS avg_actual_wind_solar_load_ratio,
  avg(actual_solar_share_of_wind_solar) AS avg_actual_solar_share_of_wind_solar,
  avg(actual_wind_share_of_wind_solar) AS avg_actual_wind_share_of_wind_solar,
  CAST(avg(forecasted_grid_load) AS DOUBLE) AS avg_forecasted_grid_load,
  CAST(avg(forecasted_wind_generation) AS DOUBLE) AS avg_forecasted_wind_generation,
  CAST(avg(forecasted_solar_generation) AS DOUBLE) AS avg_forecasted_solar_generation,
  CAST(avg(forecasted_wind_solar_generation) AS DOUBLE) AS avg_forecasted_wind_solar_generation,
  CAST(avg(forecasted_residual_load) AS DOUBLE) AS avg_forecasted_residual_load,
  CAST(min(forecasted_residual_load) AS DECIMAL(38,6)) AS min_forecasted_residual_load,
  avg(forecasted_wind_solar_load_ratio) AS avg_forecasted_wind_solar_load_ratio,
  avg(forecasted_solar_share_of_wind_solar) AS avg_forecasted_solar_share_of_wind_solar,
  avg(forecasted_wind_share_of_wind_solar) AS avg_forecasted_wind_share_of_wind_solar,
  CAST(avg(forecast_error_grid_load) AS DOUBLE) AS avg_forecast_error_grid_load,
  CAST(avg(abs_forecast_error_grid_load) AS DOUBLE) AS mae_forecast_error_grid_load,
  CAST(max(abs_forecast_error_grid_load) AS DECIMAL(38,6)) AS max_abs_forecast_error_grid_load,
  CAST(avg(forecast_error_wind_generation) AS DOUBLE) AS avg_forecast_error_wind_generation,
  CAST(avg(abs_forecast_error_wind_generation) AS DOUBLE) AS mae_forecast_error_wind_generation,
  CAST(max(abs_forecast_error_wind_generation) AS DECIMAL(38,6)) AS max_abs_forecast_error_wind_generation,
  CAST(avg(forecast_error_solar_generation) AS DOUBLE) AS avg_forecast_error_solar_generation,
  CAST(avg(abs_forecast_error_solar_generation) AS DOUBLE) AS mae_forecast_error_solar_generation,
  CAST(max(abs_forecast_error_solar_generation) AS DECIMAL(38,6)) AS max_abs_forecast_error_solar_generation,
  CAST(avg(forecast_error_residual_load) AS DOUBLE) AS avg_forecast_error_residual_load,
  CAST(avg(abs_forecast_error_residual_load) AS DOUBLE) AS mae_forecast_error_residual_load,
  CAST(max(abs_forecast_error_residual_load) AS DECIMAL(38,6)) AS max_abs_forecast_error_residual_load
FROM negative_price_event_feature_hours
GROUP BY region, resolution, event_id
