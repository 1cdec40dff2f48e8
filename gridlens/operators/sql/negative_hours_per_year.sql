-- uses: hourly_system_features
SELECT region, year, count(*) FILTER (WHERE day_ahead_price < 0) AS negative_price_hours
FROM hourly_system_features
WHERE day_ahead_price IS NOT NULL
GROUP BY region, year
