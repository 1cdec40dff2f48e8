-- uses: negative_price_events
SELECT e.region, e.start_year AS year, r.minimum_runtime_hours,
  count(*) FILTER (WHERE e.duration_hours >= r.minimum_runtime_hours) AS usable_negative_price_events,
  100.0 * count(*) FILTER (WHERE e.duration_hours >= r.minimum_runtime_hours) / count(*) AS usable_event_share_pct
FROM negative_price_events AS e,
     (SELECT CAST(unnest([1, 2, 4, 6]) AS INTEGER) AS minimum_runtime_hours) AS r
GROUP BY e.region, e.start_year, r.minimum_runtime_hours
