-- Hours that a region spans, less the hours stored for the series; names are added last, as the match ignores them.
SELECT named.source_system, source_series_id, series_name, region, resolution, observation_timestamp
FROM (
  SELECT series.source_system, series.source_series_id, region, 'hour' AS resolution, unnest(span.hours) AS observation_timestamp
  FROM (SELECT DISTINCT source_system, source_series_id, region FROM measurements WHERE resolution = 'hour') AS series
  JOIN (
    SELECT region, generate_series(min(observation_timestamp), max(observation_timestamp), INTERVAL 1 HOUR) AS hours
    FROM measurements WHERE resolution = 'hour' GROUP BY region
  ) AS span USING (region)
  EXCEPT
  SELECT source_system, source_series_id, region, resolution, observation_timestamp FROM measurements
) AS absent
JOIN (
  SELECT DISTINCT source_system, source_series_id, region, resolution, series_name
  FROM measurements WHERE series_name <> 'nuclear_generation'
) AS named USING (source_system, source_series_id, region, resolution)
