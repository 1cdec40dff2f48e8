SELECT
  CASE WHEN regexp_matches(holiday_date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(holiday_date AS DATE) END AS holiday_date,
  regexp_replace(holiday_name, '^\s+|\s+$', '', 'g') AS holiday_name,
  upper(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS region,
  CASE WHEN lower(regexp_replace(is_nationwide, '^\s+|\s+$', '', 'g')) IN ('true', 't', '1', 'yes', 'y') THEN TRUE
       WHEN lower(regexp_replace(is_nationwide, '^\s+|\s+$', '', 'g')) IN ('false', 'f', '0', 'no', 'n') THEN FALSE
  END AS is_nationwide,
  source
FROM holiday_csv
