-- uses: hourly_negative_price_features
SELECT region, month, local_hour, count(*) AS negative_price_hours
FROM hourly_negative_price_features
GROUP BY region, month, local_hour
