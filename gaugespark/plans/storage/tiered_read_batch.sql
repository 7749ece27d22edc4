-- uses: read_series_batch
SELECT * FROM read_series_batch
