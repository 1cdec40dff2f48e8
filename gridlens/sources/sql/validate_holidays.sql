WITH flags AS (
  SELECT
    NOT (regexp_matches(holiday_date, '^\d{4}-\d{2}-\d{2}$') AND TRY_CAST(holiday_date AS DATE) IS NOT NULL) AS bad_date,
    holiday_name IS NULL OR regexp_replace(holiday_name, '^\s+|\s+$', '', 'g') = '' AS blank_name,
    region IS NULL OR regexp_replace(region, '^\s+|\s+$', '', 'g') = '' AS blank_region,
    is_nationwide IS NULL OR lower(regexp_replace(is_nationwide, '^\s+|\s+$', '', 'g'))
      NOT IN ('true', 't', '1', 'yes', 'y', 'false', 'f', '0', 'no', 'n') AS bad_boolean
  FROM holiday_csv
)
SELECT 'bad_date' AS rule, count(*) FILTER (WHERE bad_date) AS bad_row_count FROM flags
UNION ALL SELECT 'blank_name', count(*) FILTER (WHERE blank_name) FROM flags
UNION ALL SELECT 'blank_region', count(*) FILTER (WHERE blank_region) FROM flags
UNION ALL SELECT 'bad_boolean', count(*) FILTER (WHERE bad_boolean) FROM flags
UNION ALL SELECT 'no_rows', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM flags
