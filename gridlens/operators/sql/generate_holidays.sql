WITH years AS (
  SELECT unnest(range(2020, 2027)) AS year
), expanded AS (
  SELECT r.*, y.year,
    (y.year % 19) AS a, (y.year // 100) AS b, (y.year % 100) AS c
  FROM holiday_rules AS r JOIN years AS y
    ON y.year >= r.valid_from_year AND (r.valid_to_year IS NULL OR y.year <= r.valid_to_year)
), easter AS (
  SELECT *, (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h FROM expanded
), easter2 AS (
  SELECT *, (32 + 2 * (b % 4) + 2 * (c // 4) - h - (c % 4)) % 7 AS l FROM easter
), easter3 AS (
  SELECT *, h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114 AS n FROM easter2
), dated AS (
  SELECT country, holiday_name, is_nationwide,
    CASE WHEN kind = 'fixed' THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE)
         WHEN kind = 'easter' THEN CAST(make_date(CAST(year AS INTEGER), CAST(n // 31 AS INTEGER), CAST(n % 31 + 1 AS INTEGER))
                                        + easter_offset_days * INTERVAL 1 DAY AS DATE) END AS holiday_date
  FROM easter3
)
SELECT holiday_date, string_agg(DISTINCT holiday_name, '; ' ORDER BY holiday_name) AS holiday_name,
  country AS region, bool_or(is_nationwide) AS is_nationwide
FROM dated WHERE holiday_date IS NOT NULL
GROUP BY holiday_date, country
