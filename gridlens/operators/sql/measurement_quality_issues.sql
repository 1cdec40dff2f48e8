SELECT * FROM (
  SELECT *,
    CASE WHEN value IS NULL THEN 'missing_value'
         WHEN series_name LIKE '%generation' AND value < 0 THEN 'negative_generation'
         WHEN series_name = 'grid_load' AND value < 0 THEN 'negative_load' END AS quality_issue
  FROM measurements
  WHERE series_name <> 'nuclear_generation'
) AS q
WHERE quality_issue IS NOT NULL
