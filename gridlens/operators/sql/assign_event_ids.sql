-- uses: negative_price_event_feature_hours
SELECT region, resolution, observation_timestamp, CAST(event_id AS BIGINT) AS event_id
FROM negative_price_event_feature_hours
