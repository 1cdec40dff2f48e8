-- uses: holiday_file_rows
WITH typed AS (
  SELECT file_order,
    CASE WHEN regexp_matches(holiday_date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(holiday_date AS DATE) END AS holiday_date,
    regexp_replace(holiday_name, '^\s+|\s+$', '', 'g') AS holiday_name,
    upper(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS region,
    CASE WHEN lower(regexp_replace(is_nationwide, '^\s+|\s+$', '', 'g')) IN ('true', 't', '1', 'yes', 'y') THEN TRUE
         WHEN lower(regexp_replace(is_nationwide, '^\s+|\s+$', '', 'g')) IN ('false', 'f', '0', 'no', 'n') THEN FALSE
    END AS is_nationwide,
    source
  FROM holiday_file_rows
), newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY holiday_date, region, holiday_name ORDER BY file_order DESC) AS rn
    FROM typed
    WHERE holiday_date IS NOT NULL AND holiday_name IS NOT NULL AND holiday_name <> ''
      AND region IS NOT NULL AND region <> '' AND is_nationwide IS NOT NULL
  ) AS t WHERE rn = 1
)
SELECT holiday_date, holiday_name, region, is_nationwide, source FROM newest
UNION ALL
SELECT h.holiday_date, h.holiday_name, h.region, h.is_nationwide, h.source
FROM holidays AS h
WHERE NOT EXISTS (SELECT 1 FROM newest AS n WHERE n.holiday_date = h.holiday_date AND n.region = h.region
                  AND n.holiday_name = h.holiday_name)
