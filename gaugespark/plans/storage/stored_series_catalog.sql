-- uses: corrected_samples, resolved_series
SELECT s.*, min(ts) AS from_ts, max(ts) AS to_ts, count(ts) AS row_count
FROM resolved_series s LEFT JOIN corrected_samples USING (point_id) GROUP BY ALL
