-- uses: hourly_system_features, negative_price_events
WITH hours AS (
  SELECT region, year, count(*) AS priced_hours,
    count(*) FILTER (WHERE day_ahead_price < 0) AS negative_price_hours,
    100.0 * count(*) FILTER (WHERE day_ahead_price < 0) / count(*) AS share_pct
  FROM hourly_system_features WHERE day_ahead_price IS NOT NULL GROUP BY region, year
), ev AS (
  SELECT region, start_year AS year, count(*) AS events, max(duration_hours) AS longest_event_hours
  FROM negative_price_events GROUP BY region, start_year
), ranked AS (
  SELECT h.year, CAST(row_number() OVER (PARTITION BY h.year ORDER BY h.share_pct DESC, h.region ASC) AS INTEGER) AS rank,
    h.region, h.priced_hours, h.negative_price_hours, h.share_pct,
    COALESCE(ev.events, 0) AS events, COALESCE(ev.longest_event_hours, 0) AS longest_event_hours
  FROM hours AS h LEFT JOIN ev USING (region, year)
)
SELECT * FROM ranked WHERE rank <= 10
