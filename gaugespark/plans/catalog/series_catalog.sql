-- uses: resolved_series, record_period
SELECT s.*, from_ts, to_ts FROM resolved_series s LEFT JOIN record_period USING (point_id)
