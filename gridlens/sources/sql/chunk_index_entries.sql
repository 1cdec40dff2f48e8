WITH newest AS (
  SELECT * FROM (
    SELECT *, max(fetched_at) OVER (PARTITION BY source_series_id, region, resolution) AS latest FROM chunk_index
  ) AS i
  WHERE fetched_at = latest AND json_valid(index_json)
), listed AS (
  SELECT source_series_id, region, resolution,
    unnest(TRY_CAST(json_extract(index_json, '$.timestamps') AS BIGINT[])) AS chunk_timestamp_ms
  FROM newest
)
SELECT DISTINCT source_series_id, region, resolution, chunk_timestamp_ms,
  (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(chunk_timestamp_ms)) AS chunk_timestamp
FROM listed WHERE chunk_timestamp_ms IS NOT NULL
