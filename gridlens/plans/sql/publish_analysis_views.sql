-- uses: measurement_quality_issues, missing_hourly_measurements, cleaned_measurements, hourly_market_features, hourly_calendar_features, hourly_system_features, hourly_negative_price_features, negative_price_event_hours, negative_price_events, yearly_negative_price_event_summary
SELECT 'measurement_quality_issues' AS view_name, count(*) AS row_count FROM measurement_quality_issues
UNION ALL
SELECT 'missing_hourly_measurements' AS view_name, count(*) AS row_count FROM missing_hourly_measurements
UNION ALL
SELECT 'cleaned_measurements' AS view_name, count(*) AS row_count FROM cleaned_measurements
UNION ALL
SELECT 'hourly_market_features' AS view_name, count(*) AS row_count FROM hourly_market_features
UNION ALL
SELECT 'hourly_calendar_features' AS view_name, count(*) AS row_count FROM hourly_calendar_features
UNION ALL
SELECT 'hourly_system_features' AS view_name, count(*) AS row_count FROM hourly_system_features
UNION ALL
SELECT 'hourly_negative_price_features' AS view_name, count(*) AS row_count FROM hourly_negative_price_features
UNION ALL
SELECT 'negative_price_event_hours' AS view_name, count(*) AS row_count FROM negative_price_event_hours
UNION ALL
SELECT 'negative_price_events' AS view_name, count(*) AS row_count FROM negative_price_events
UNION ALL
SELECT 'yearly_negative_price_event_summary' AS view_name, count(*) AS row_count FROM yearly_negative_price_event_summary
