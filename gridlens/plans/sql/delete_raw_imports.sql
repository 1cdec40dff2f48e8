-- the cutoff of the registered job: local 2025-10-27 00:00, which is 2025-10-26 23:00 UTC
SELECT r.id, r.source_series_id, r.region, r.resolution, r.chunk_timestamp_ms,
  CAST(COALESCE(m.n, 0) AS BIGINT) AS measurement_rows_deleted
FROM raw_imports AS r
LEFT JOIN (SELECT raw_import_id, count(*) AS n FROM measurements GROUP BY raw_import_id) AS m
  ON m.raw_import_id = r.id
WHERE r.chunk_timestamp < TIMESTAMPTZ '2025-10-26 23:00:00+00'
