-- uses: read_series_daily
SELECT * FROM read_series_daily
