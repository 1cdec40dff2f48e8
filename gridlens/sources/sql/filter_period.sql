-- the period of the registered job: local 2025-10-26 02:30 (first occurrence) to 2026-03-29 02:30 (winter offset)
SELECT raw_import_id, source_system, source_series_id, series_name, region, resolution, unit,
  observation_timestamp_ms, observation_timestamp, value
FROM measurements
WHERE observation_timestamp >= TIMESTAMPTZ '2025-10-26 00:30:00+00'
  AND observation_timestamp <= TIMESTAMPTZ '2026-03-29 01:30:00+00'
