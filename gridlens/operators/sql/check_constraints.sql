SELECT 'raw_imports' AS table_name, 'null_required' AS check_name,
  count(*) FILTER (WHERE id IS NULL OR source_system IS NULL OR source_series_id IS NULL OR series_name IS NULL
    OR region IS NULL OR resolution IS NULL OR unit IS NULL OR chunk_timestamp_ms IS NULL OR chunk_timestamp IS NULL
    OR fetched_at IS NULL OR source_url IS NULL OR raw_payload IS NULL) AS violation_count
FROM raw_imports
UNION ALL
SELECT 'raw_imports', 'duplicate_key', count(*) FROM (
  SELECT 1 FROM raw_imports GROUP BY source_system, source_series_id, region, resolution, chunk_timestamp_ms HAVING count(*) > 1) AS d
UNION ALL
SELECT 'raw_imports', 'duplicate_id', count(*) FROM (SELECT 1 FROM raw_imports GROUP BY id HAVING count(*) > 1) AS d
UNION ALL
SELECT 'measurements', 'null_required',
  count(*) FILTER (WHERE id IS NULL OR raw_import_id IS NULL OR source_system IS NULL OR source_series_id IS NULL
    OR series_name IS NULL OR region IS NULL OR resolution IS NULL OR unit IS NULL
    OR observation_timestamp_ms IS NULL OR observation_timestamp IS NULL)
FROM measurements
UNION ALL
SELECT 'measurements', 'duplicate_key', count(*) FROM (
  SELECT 1 FROM measurements GROUP BY source_system, source_series_id, region, resolution, observation_timestamp_ms HAVING count(*) > 1) AS d
UNION ALL
SELECT 'measurements', 'duplicate_id', count(*) FROM (SELECT 1 FROM measurements GROUP BY id HAVING count(*) > 1) AS d
UNION ALL
SELECT 'measurements', 'orphan', count(*) FROM measurements WHERE raw_import_id NOT IN (SELECT id FROM raw_imports)
UNION ALL
SELECT 'holidays', 'null_required',
  count(*) FILTER (WHERE id IS NULL OR holiday_date IS NULL OR holiday_name IS NULL OR region IS NULL OR is_nationwide IS NULL)
FROM holidays
UNION ALL
SELECT 'holidays', 'duplicate_key', count(*) FROM (
  SELECT 1 FROM holidays GROUP BY holiday_date, region, holiday_name HAVING count(*) > 1) AS d
