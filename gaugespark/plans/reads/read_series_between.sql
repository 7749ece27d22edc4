-- uses: series_samples, record_period
WITH buckets AS (
    SELECT ext_site_id, mtype, point_id, date_trunc('hour', ts) AS ts,
           sum(billionths) AS total, if(mtype = 'rainfall', 1, count(billionths)) AS n
    FROM series_samples JOIN record_period USING (point_id)
    WHERE mtype IN ('flow', 'water level', 'rainfall') AND to_ts > '2023-07-01' AND from_ts < '2024-01-01'
      AND ts BETWEEN '2023-07-01' AND '2024-01-01'
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (total, n), sign(total) * ((abs(total) + n * 500000) // (n * 1000000)) / 1000 AS value FROM buckets
