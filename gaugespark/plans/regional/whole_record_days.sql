-- uses: point_mtypes
SELECT point_id, mtype, ts::DATE AS date, avg(value) AS mean, sum(value) AS total
FROM (
    SELECT point_id, ts, max(value) AS value FROM (FROM samples UNION ALL FROM sample_history)
    WHERE isfinite(value) GROUP BY ALL
) JOIN point_mtypes USING (point_id)
WHERE value >= 0 GROUP BY ALL
