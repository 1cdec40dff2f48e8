-- uses: hourly_market_features
SELECT *,
  CAST(local_timestamp AS DATE) AS local_date,
  CAST(hour(local_timestamp) AS INTEGER) AS local_hour,
  CAST(isodow(local_timestamp) AS INTEGER) AS day_of_week,
  CAST(week(local_timestamp) AS INTEGER) AS calendar_week,
  CAST(month(local_timestamp) AS INTEGER) AS month,
  CAST(year(local_timestamp) AS INTEGER) AS year,
  isodow(local_timestamp) IN (6, 7) AS is_weekend,
  CASE WHEN hour(local_timestamp) BETWEEN 6 AND 21 THEN 'day' ELSE 'night' END AS day_night,
  CASE WHEN month(local_timestamp) IN (12, 1, 2) THEN 'winter'
       WHEN month(local_timestamp) IN (3, 4, 5) THEN 'spring'
       WHEN month(local_timestamp) IN (6, 7, 8) THEN 'summer'
       ELSE 'autumn' END AS season
FROM (
  SELECT *, (observation_timestamp AT TIME ZONE 'Europe/Berlin') AS local_timestamp
  FROM hourly_market_features
) AS m
