WITH catalog AS (
  SELECT DISTINCT source_series_id, region, resolution, series_name, unit FROM series_catalog
), loadable AS (
  SELECT * FROM chunk_payloads
  WHERE CASE WHEN json_valid(payload) THEN (CASE WHEN json_type(payload) = 'OBJECT' THEN list_contains(json_keys(payload), 'series') ELSE FALSE END) ELSE FALSE END
), pairs AS (
  SELECT source_url, fetched_at, source_series_id, region, resolution,
    unnest(TRY_CAST(json_extract(payload, '$.series') AS JSON[])) AS pair
  FROM loadable
), typed AS (
  SELECT *, CASE WHEN regexp_matches(json_extract_string(pair, '$[0]'), '^-?[0-9]+$') THEN TRY_CAST(json_extract_string(pair, '$[0]') AS BIGINT) END AS observation_timestamp_ms,
    TRY_CAST(json_extract_string(pair, '$[1]') AS DECIMAL(18,6)) AS value
  FROM pairs
)
SELECT t.source_url, t.fetched_at, 'SMARD' AS source_system, t.source_series_id, c.series_name, t.region,
  t.resolution, c.unit, t.observation_timestamp_ms, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(t.observation_timestamp_ms)) AS observation_timestamp,
  t.value
FROM typed AS t JOIN catalog AS c USING (source_series_id, region, resolution)
WHERE t.observation_timestamp_ms IS NOT NULL
