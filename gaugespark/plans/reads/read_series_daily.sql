-- uses: series_samples
WITH buckets AS (
    SELECT ext_site_id, mtype, point_id, ts::DATE::TIMESTAMP AS ts,
           sum(billionths) AS total, if(mtype = 'rainfall', 1, count(billionths)) AS n
    FROM series_samples GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (total, n), sign(total) * ((abs(total) + n * 500000) // (n * 1000000)) / 1000 AS value FROM buckets
