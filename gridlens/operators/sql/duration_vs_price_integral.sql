-- uses: negative_price_events
SELECT region, event_id, CAST(start_year AS VARCHAR) AS start_year, duration_hours,
  CAST(abs(price_integral_eur_per_mwh_hour) AS DOUBLE) AS abs_price_integral
FROM negative_price_events
WHERE duration_hours IS NOT NULL AND price_integral_eur_per_mwh_hour IS NOT NULL
