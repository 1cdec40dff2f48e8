-- uses: hourly_negative_price_features, negative_price_events
WITH hours AS (
  SELECT region, year, count(*) AS n FROM hourly_negative_price_features GROUP BY region, year
), starts AS (
  SELECT region, start_year AS year, count(*) AS n FROM negative_price_events GROUP BY region, start_year
), both_sides AS (
  SELECT COALESCE(h.region, s.region) AS region, COALESCE(h.year, s.year) AS year,
    COALESCE(h.n, 0) AS hours, COALESCE(s.n, 0) AS events
  FROM hours AS h FULL OUTER JOIN starts AS s ON h.region = s.region AND h.year = s.year
)
SELECT region, year, 'Negative price hours' AS metric, CAST(hours AS BIGINT) AS count FROM both_sides
UNION ALL
SELECT region, year, 'Negative price events', CAST(events AS BIGINT) FROM both_sides
