-- uses: hourly_negative_price_features
SELECT region, month, local_hour, count(*) AS negative_price_hours,
  CAST(sum(day_ahead_price) AS DOUBLE) / count(day_ahead_price) AS avg_negative_price,
  min(day_ahead_price) AS min_price
FROM hourly_negative_price_features
GROUP BY region, month, local_hour
