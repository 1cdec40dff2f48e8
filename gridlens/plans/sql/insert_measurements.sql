-- uses: measurement_candidates
SELECT source_system, source_series_id, series_name, region, resolution, unit,
  (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(observation_timestamp_ms)) AS observation_timestamp, observation_timestamp_ms, value
FROM (
  SELECT *, row_number() OVER (PARTITION BY source_system, source_series_id, region, resolution, observation_timestamp_ms
                               ORDER BY fetched_at, pair_index, source_url, value NULLS FIRST) AS rn
  FROM measurement_candidates
  WHERE observation_timestamp_ms IS NOT NULL
) AS c
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM measurements AS m
  WHERE m.source_system = c.source_system AND m.source_series_id = c.source_series_id AND m.region = c.region
    AND m.resolution = c.resolution AND m.observation_timestamp_ms = c.observation_timestamp_ms
)
