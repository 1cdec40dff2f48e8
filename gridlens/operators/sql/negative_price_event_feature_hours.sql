-- uses: hourly_negative_price_features
SELECT * EXCLUDE (is_start), CAST(row_number() OVER (PARTITION BY region, resolution, event_id ORDER BY observation_timestamp) AS INTEGER) AS event_hour_index
FROM (
  SELECT *, sum(is_start) OVER (PARTITION BY region, resolution ORDER BY observation_timestamp
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_id
  FROM (
    SELECT *, CASE WHEN lag(observation_timestamp) OVER (PARTITION BY region, resolution ORDER BY observation_timestamp)
                        = observation_timestamp - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS is_start
    FROM hourly_negative_price_features
  ) AS s
) AS e
