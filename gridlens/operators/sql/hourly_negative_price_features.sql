-- uses: hourly_system_features
SELECT * FROM hourly_system_features WHERE day_ahead_price < 0
