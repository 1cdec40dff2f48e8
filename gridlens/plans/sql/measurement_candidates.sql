WITH catalog AS (
  SELECT DISTINCT source_series_id, region, resolution, series_name, unit FROM series_catalog
), loadable AS (
  SELECT *, TRY_CAST(json_extract(payload, '$.series') AS JSON[]) AS pairs FROM chunk_payloads
  WHERE CASE WHEN json_valid(payload) THEN (CASE WHEN json_type(payload) = 'OBJECT' THEN list_contains(json_keys(payload), 'series') ELSE FALSE END) ELSE FALSE END
), exploded AS (
  SELECT source_url, source_series_id, region, resolution, chunk_timestamp_ms, fetched_at,
    unnest(pairs) AS pair, unnest(generate_series(1, len(pairs))) AS pair_index
  FROM loadable WHERE len(pairs) > 0
)
SELECT 'SMARD' AS source_system, e.source_series_id, c.series_name, e.region, e.resolution, c.unit,
  e.chunk_timestamp_ms, e.fetched_at, e.pair_index, e.source_url,
  CASE WHEN regexp_matches(json_extract_string(e.pair, '$[0]'), '^-?[0-9]+$') THEN TRY_CAST(json_extract_string(e.pair, '$[0]') AS BIGINT) END AS observation_timestamp_ms,
  TRY_CAST(json_extract_string(e.pair, '$[1]') AS DECIMAL(18,6)) AS value
FROM exploded AS e JOIN catalog AS c USING (source_series_id, region, resolution)
