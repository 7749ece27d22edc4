-- uses: corrected_samples, stored_series_catalog
WITH buckets AS (
    SELECT ext_site_id, mtype, point_id, date_trunc('month', ts)::TIMESTAMP AS ts,
           sum(billionths) AS total, if(mtype = 'rainfall', 1, count(billionths)) AS n
    FROM corrected_samples JOIN stored_series_catalog USING (point_id)
    WHERE mtype IN ('flow', 'water level', 'rainfall') AND to_ts > '2022-11-15' AND from_ts < '2024-02-10'
      AND ts BETWEEN '2022-11-15' AND '2024-02-10'
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (total, n), sign(total) * ((abs(total) + n * 500000) // (n * 1000000)) / 1000 AS value FROM buckets
