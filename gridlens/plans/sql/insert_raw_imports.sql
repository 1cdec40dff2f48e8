-- uses: raw_import_records
SELECT r.source_system, r.source_series_id, r.region, r.resolution, r.chunk_timestamp_ms,
  s.stored_id IS NOT NULL AS existed,
  COALESCE(CAST(s.stored_id AS VARCHAR), r.id) AS raw_import_id
FROM raw_import_records AS r
LEFT JOIN (
  SELECT source_system, source_series_id, region, resolution, chunk_timestamp_ms, min(id) AS stored_id
  FROM raw_imports GROUP BY ALL
) AS s USING (source_system, source_series_id, region, resolution, chunk_timestamp_ms)
