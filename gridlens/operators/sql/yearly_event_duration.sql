-- uses: negative_price_events
SELECT region, start_year AS year, count(*) AS negative_price_events,
  CAST(quantile_cont(duration_hours, 0.5) AS DOUBLE) AS median_event_duration_hours
FROM negative_price_events GROUP BY region, start_year
