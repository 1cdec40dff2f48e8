-- uses: chunk_index_entries
SELECT source_series_id, region, resolution, chunk_timestamp_ms
FROM (
  SELECT *, lead(chunk_timestamp_ms) OVER (PARTITION BY source_series_id, region, resolution
                                          ORDER BY chunk_timestamp_ms) AS next_start
  FROM chunk_index_entries
) AS c
-- the period of the registered job: local 2025-10-26 02:30 (first occurrence) to 2026-03-29 02:30 (winter offset)
WHERE (next_start IS NULL OR next_start > 1761438600000) AND chunk_timestamp_ms <= 1774747800000
