-- uses: upsert_holidays
SELECT * FROM upsert_holidays
