-- uses: missing_hourly_measurements
WITH keyed AS (
  SELECT source_system, source_series_id, region, resolution, observation_timestamp_ms,
    min(series_name) AS name, count(*) AS n,
    count(*) FILTER (WHERE value IS NULL) AS nulls,
    count(*) FILTER (WHERE series_name <> 'nuclear_generation' AND value IS NOT NULL AND value < 0
                     AND (series_name LIKE '%generation' OR series_name = 'grid_load')) AS flagged,
    count(*) FILTER (WHERE raw_import_id NOT IN (SELECT id FROM raw_imports)) AS orphans
  FROM measurements
  GROUP BY ALL
), series AS (
  SELECT source_system, source_series_id, region, resolution, min(name) AS series_name,
    CAST(sum(n) AS BIGINT) AS row_count, CAST(sum(nulls) AS BIGINT) AS null_value_count,
    CAST(sum(flagged) AS BIGINT) AS flagged_negative_count,
    count(*) FILTER (WHERE n > 1) AS duplicate_key_count, CAST(sum(orphans) AS BIGINT) AS orphan_row_count
  FROM keyed GROUP BY ALL
), missing AS (
  SELECT source_system, source_series_id, region, resolution, count(*) AS missing_hour_count
  FROM missing_hourly_measurements GROUP BY ALL
)
SELECT s.source_system, s.source_series_id, s.region, s.resolution, s.series_name, s.row_count,
  s.null_value_count, s.flagged_negative_count, COALESCE(m.missing_hour_count, 0) AS missing_hour_count,
  s.duplicate_key_count, s.orphan_row_count
FROM series AS s LEFT JOIN missing AS m USING (source_system, source_series_id, region, resolution)
