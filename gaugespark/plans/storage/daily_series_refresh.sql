-- uses: merged_samples, resolved_series
WITH buckets AS (
    SELECT ext_site_id, mtype, point_id, ts::DATE::TIMESTAMP AS ts, bool_or(origin <> 'kept') AS refreshed,
           sum(billionths) AS total, if(mtype = 'rainfall', 1, count(billionths)) AS n
    FROM merged_samples JOIN resolved_series USING (point_id) GROUP BY 1, 2, 3, 4
)
SELECT ext_site_id, mtype, point_id, ts,
       sign(total) * ((abs(total) + n * 500000) // (n * 1000000)) / 1000 AS value, refreshed
FROM buckets
