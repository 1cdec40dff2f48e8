-- uses: negative_price_event_table
SELECT region, resolution, start_year AS year,
  count(*) AS number_of_negative_price_events,
  CAST(sum(duration_hours) AS BIGINT) AS negative_price_hours,
  avg(duration_hours) AS avg_event_duration_hours,
  CAST(quantile_cont(duration_hours, 0.5) AS DOUBLE) AS median_event_duration_hours,
  min(duration_hours) AS min_event_duration_hours,
  max(duration_hours) AS max_event_duration_hours,
  avg(avg_day_ahead_price) AS avg_event_avg_day_ahead_price,
  min(min_day_ahead_price) AS yearly_min_day_ahead_price,
  avg(CAST(min_day_ahead_price AS DOUBLE)) AS avg_event_min_day_ahead_price,
  avg(avg_forecasted_residual_load) AS avg_event_forecasted_residual_load,
  avg(avg_forecasted_wind_solar_load_ratio) AS avg_event_forecasted_wind_solar_load_ratio,
  avg(avg_forecasted_solar_share_of_wind_solar) AS avg_event_forecasted_solar_share_of_wind_solar,
  avg(avg_forecasted_wind_share_of_wind_solar) AS avg_event_forecasted_wind_share_of_wind_solar,
  avg(avg_forecast_error_residual_load) AS avg_event_forecast_error_residual_load,
  avg(mae_forecast_error_residual_load) AS avg_event_mae_forecast_error_residual_load,
  max(max_abs_forecast_error_residual_load) AS max_event_abs_forecast_error_residual_load
FROM negative_price_event_table
GROUP BY region, resolution, start_year
