-- uses: ingest_appended_measurements
SELECT * FROM ingest_appended_measurements
