-- uses: chunk_index_entries, latest_chunk_payloads, ingest_appended_measurements
WITH active AS (
  SELECT DISTINCT source_series_id, region, resolution, series_name FROM series_catalog WHERE active
), selected AS (
  SELECT source_series_id, region, resolution, count(*) AS n FROM chunk_index_entries GROUP BY ALL
), processed AS (
  SELECT l.source_series_id, l.region, l.resolution, count(*) AS n
  FROM latest_chunk_payloads AS l
  JOIN chunk_index_entries AS e USING (source_series_id, region, resolution, chunk_timestamp_ms)
  WHERE CASE WHEN json_valid(l.payload) THEN (CASE WHEN json_type(l.payload) = 'OBJECT' THEN list_contains(json_keys(l.payload), 'series') ELSE FALSE END) ELSE FALSE END
  GROUP BY ALL
), appended AS (
  SELECT source_series_id, region, resolution, count(*) AS n FROM ingest_appended_measurements GROUP BY ALL
)
SELECT a.source_series_id, a.region, a.resolution, a.series_name,
  CAST(COALESCE(s.n, 0) AS BIGINT) AS selected_chunk_count,
  CAST(COALESCE(p.n, 0) AS BIGINT) AS processed_chunk_count,
  CAST(COALESCE(m.n, 0) AS BIGINT) AS measurement_row_count
FROM active AS a
LEFT JOIN selected AS s USING (source_series_id, region, resolution)
LEFT JOIN processed AS p USING (source_series_id, region, resolution)
LEFT JOIN appended AS m USING (source_series_id, region, resolution)
