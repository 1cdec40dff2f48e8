-- uses: latest_chunk_payloads
SELECT sha256(concat_ws(chr(31), 'SMARD', l.source_series_id, l.region, l.resolution, CAST(l.chunk_timestamp_ms AS VARCHAR))) AS id,
  'SMARD' AS source_system, l.source_series_id, c.series_name, l.region, l.resolution, c.unit,
  l.chunk_timestamp_ms, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(l.chunk_timestamp_ms)) AS chunk_timestamp, l.fetched_at,
  l.source_url, l.payload AS raw_payload
FROM latest_chunk_payloads AS l
JOIN (SELECT DISTINCT source_series_id, region, resolution, series_name, unit FROM series_catalog) AS c
  USING (source_series_id, region, resolution)
