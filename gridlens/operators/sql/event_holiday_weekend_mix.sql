-- uses: negative_price_events
SELECT region, start_year AS year, contains_weekend AS touches_weekend, contains_holiday AS touches_holiday,
  count(*) AS event_count, avg(duration_hours) AS mean_duration_hours
FROM negative_price_events GROUP BY ALL
