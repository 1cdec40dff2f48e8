-- uses: hourly_negative_price_features
SELECT region, year, generation_type, share FROM (
  SELECT region, year, 'Solar share' AS generation_type, avg(forecasted_solar_share_of_wind_solar) AS share
  FROM hourly_negative_price_features
  WHERE forecasted_solar_share_of_wind_solar IS NOT NULL AND forecasted_wind_share_of_wind_solar IS NOT NULL
  GROUP BY region, year
  UNION ALL
  SELECT region, year, 'Wind share', avg(forecasted_wind_share_of_wind_solar)
  FROM hourly_negative_price_features
  WHERE forecasted_solar_share_of_wind_solar IS NOT NULL AND forecasted_wind_share_of_wind_solar IS NOT NULL
  GROUP BY region, year
) AS s
