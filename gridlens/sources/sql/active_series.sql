SELECT DISTINCT source_series_id, region, resolution, series_name, display_name, category, unit
FROM series_catalog WHERE active
