-- uses: series_samples
WITH ruled AS (
    SELECT *, CASE WHEN mtype = 'rainfall' THEN 'sum' WHEN mtype IN ('rainfall depth', 'wind speed') THEN 'max'
                   WHEN mtype = 'battery voltage' THEN 'min' ELSE 'mean' END AS rule
    FROM series_samples
), buckets AS (
    SELECT ext_site_id, mtype, point_id, ts::DATE::TIMESTAMP AS ts, rule,
           CASE rule WHEN 'max' THEN max(billionths) WHEN 'min' THEN min(billionths) ELSE sum(billionths) END AS total,
           if(rule = 'mean', count(billionths), 1) AS n
    FROM ruled GROUP BY 1, 2, 3, 4, 5
)
SELECT * EXCLUDE (total, n), sign(total) * ((abs(total) + n * 500000) // (n * 1000000)) / 1000 AS value FROM buckets
