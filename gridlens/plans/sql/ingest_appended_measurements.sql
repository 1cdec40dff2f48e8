-- uses: chunk_index_entries, latest_chunk_payloads
WITH active AS (
  SELECT DISTINCT source_series_id, region, resolution FROM series_catalog WHERE active
), chosen AS (
  SELECT l.* FROM latest_chunk_payloads AS l
  JOIN chunk_index_entries AS e USING (source_series_id, region, resolution, chunk_timestamp_ms)
  JOIN active AS a USING (source_series_id, region, resolution)
), loadable AS (
  SELECT *, TRY_CAST(json_extract(payload, '$.series') AS JSON[]) AS pairs FROM chosen
  WHERE CASE WHEN json_valid(payload) THEN (CASE WHEN json_type(payload) = 'OBJECT' THEN list_contains(json_keys(payload), 'series') ELSE FALSE END) ELSE FALSE END
), exploded AS (
  SELECT source_url, source_series_id, region, resolution, fetched_at, unnest(pairs) AS pair,
    unnest(generate_series(1, len(pairs))) AS pair_index
  FROM loadable WHERE len(pairs) > 0
), typed AS (
  SELECT 'SMARD' AS source_system, source_url, source_series_id, region, resolution, fetched_at, pair_index,
    CASE WHEN regexp_matches(json_extract_string(pair, '$[0]'), '^-?[0-9]+$') THEN TRY_CAST(json_extract_string(pair, '$[0]') AS BIGINT) END AS observation_timestamp_ms,
    TRY_CAST(json_extract_string(pair, '$[1]') AS DECIMAL(18,6)) AS value
  FROM exploded
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_system, source_series_id, region, resolution, observation_timestamp_ms
                                 ORDER BY fetched_at, pair_index, source_url, value NULLS FIRST) AS rn
    FROM typed WHERE observation_timestamp_ms IS NOT NULL
  ) AS t WHERE rn = 1
)
SELECT f.source_system, f.source_series_id, f.region, f.resolution, f.observation_timestamp_ms, f.value
FROM firsts AS f
WHERE NOT EXISTS (
  SELECT 1 FROM measurements AS m
  WHERE m.source_system = f.source_system AND m.source_series_id = f.source_series_id AND m.region = f.region
    AND m.resolution = f.resolution AND m.observation_timestamp_ms = f.observation_timestamp_ms
)
