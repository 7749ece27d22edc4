-- uses: read_series_daily, exact_samples
SELECT d.*, value_count FROM read_series_daily d
JOIN (SELECT point_id, ts::DATE::TIMESTAMP AS ts, count(billionths) AS value_count FROM exact_samples GROUP BY 1, 2)
USING (point_id, ts)
