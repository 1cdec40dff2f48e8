SELECT region, min(observation_timestamp) AS event_start_utc, max(observation_timestamp) AS event_last_step_utc,
  count(*) * 0.25 AS duration_hours, min(price) AS min_day_ahead_price,
  CAST(sum(price) * 0.25 AS DECIMAL(38,6)) AS price_integral_eur_per_mwh_hour
FROM (
  SELECT *, sum(is_start) OVER (PARTITION BY region ORDER BY observation_timestamp
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_id
  FROM (
    SELECT *, CASE WHEN lag(observation_timestamp) OVER (PARTITION BY region ORDER BY observation_timestamp)
                        = observation_timestamp - INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS is_start
    FROM (
      SELECT region, observation_timestamp, max(value) AS price
      FROM measurements
      WHERE series_name = 'day_ahead_price' AND resolution = 'quarterhour' AND value IS NOT NULL
      GROUP BY region, observation_timestamp
    ) AS p
    WHERE price < 0
  ) AS s
) AS e
GROUP BY region, event_id
