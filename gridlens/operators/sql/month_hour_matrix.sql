-- uses: hourly_system_features, hourly_negative_price_features
SELECT g.region, CAST(g.month AS INTEGER) AS month,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 0) AS BIGINT) AS hour_0,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 1) AS BIGINT) AS hour_1,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 2) AS BIGINT) AS hour_2,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 3) AS BIGINT) AS hour_3,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 4) AS BIGINT) AS hour_4,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 5) AS BIGINT) AS hour_5,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 6) AS BIGINT) AS hour_6,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 7) AS BIGINT) AS hour_7,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 8) AS BIGINT) AS hour_8,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 9) AS BIGINT) AS hour_9,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 10) AS BIGINT) AS hour_10,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 11) AS BIGINT) AS hour_11,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 12) AS BIGINT) AS hour_12,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 13) AS BIGINT) AS hour_13,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 14) AS BIGINT) AS hour_14,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 15) AS BIGINT) AS hour_15,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 16) AS BIGINT) AS hour_16,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 17) AS BIGINT) AS hour_17,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 18) AS BIGINT) AS hour_18,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 19) AS BIGINT) AS hour_19,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 20) AS BIGINT) AS hour_20,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 21) AS BIGINT) AS hour_21,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 22) AS BIGINT) AS hour_22,
  CAST(count(n.local_hour) FILTER (WHERE n.local_hour = 23) AS BIGINT) AS hour_23
FROM (
  SELECT r.region, m.month
  FROM (SELECT DISTINCT region FROM hourly_system_features) AS r,
       (SELECT unnest(range(1, 13)) AS month) AS m
) AS g
LEFT JOIN hourly_negative_price_features AS n ON n.region = g.region AND n.month = g.month
GROUP BY g.region, g.month
