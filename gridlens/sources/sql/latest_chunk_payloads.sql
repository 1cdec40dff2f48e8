SELECT source_series_id, region, resolution, chunk_timestamp_ms, fetched_at, source_url, payload
FROM (
  SELECT *, row_number() OVER (PARTITION BY source_series_id, region, resolution, chunk_timestamp_ms
                               ORDER BY fetched_at DESC, payload DESC, url_ok DESC, source_url DESC) AS rn
  FROM (
    SELECT *, suffix(source_url, printf('/%s/%s/%s_%s_%s_%d.json', source_series_id, region, source_series_id,
                                        region, resolution, chunk_timestamp_ms)) AS url_ok
    FROM chunk_payloads
  ) AS u
) AS p
WHERE rn = 1
