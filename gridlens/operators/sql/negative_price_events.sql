-- uses: negative_price_event_table
SELECT region, resolution, event_id, event_start_utc, event_last_hour_utc, event_end_utc_exclusive,
  event_start_local, event_last_hour_local, event_end_local_exclusive, duration_hours,
  start_year, start_month, start_calendar_week, start_season, start_day_of_week, start_local_hour,
  contains_weekend, contains_holiday, avg_day_ahead_price, min_day_ahead_price, max_day_ahead_price,
  price_integral_eur_per_mwh_hour
FROM negative_price_event_table
