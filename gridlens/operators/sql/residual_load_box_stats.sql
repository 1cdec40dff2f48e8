-- uses: residual_load_by_price_group
SELECT q.region, q.price_group, q.hour_count, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(x) FILTER (WHERE x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(x) FILTER (WHERE x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE x < q.q1 - 1.5 * (q.q3 - q.q1) OR x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outlier_count,
  q.min_value, q.max_value
FROM (
  SELECT region, price_group, count(*) AS hour_count,
    quantile_cont(CAST(forecasted_residual_load AS DOUBLE), 0.25) AS q1,
    quantile_cont(CAST(forecasted_residual_load AS DOUBLE), 0.5) AS median,
    quantile_cont(CAST(forecasted_residual_load AS DOUBLE), 0.75) AS q3,
    min(CAST(forecasted_residual_load AS DOUBLE)) AS min_value,
    max(CAST(forecasted_residual_load AS DOUBLE)) AS max_value
  FROM residual_load_by_price_group
  GROUP BY region, price_group
) AS q
JOIN (SELECT region, price_group, CAST(forecasted_residual_load AS DOUBLE) AS x FROM residual_load_by_price_group) AS v
  USING (region, price_group)
GROUP BY q.region, q.price_group, q.hour_count, q.q1, q.median, q.q3, q.min_value, q.max_value
