-- uses: series_samples
WITH placed AS (
    SELECT *, unnest(['W', 'M', 'Q', 'A']) AS resample_code,
           unnest([date_trunc('week', ts), date_trunc('month', ts),
                   date_trunc('quarter', ts), date_trunc('year', ts)]) AS bucket
    FROM series_samples
), buckets AS (
    SELECT resample_code, ext_site_id, mtype, point_id, bucket::TIMESTAMP AS ts,
           sum(billionths) AS total, if(mtype = 'rainfall', 1, count(billionths)) AS n
    FROM placed GROUP BY 1, 2, 3, 4, 5
)
SELECT * EXCLUDE (total, n), sign(total) * ((abs(total) + n * 500000) // (n * 1000000)) / 1000 AS value FROM buckets
