-- uses: negative_price_events
SELECT region, duration_hours, count(*) AS event_count FROM negative_price_events GROUP BY region, duration_hours
