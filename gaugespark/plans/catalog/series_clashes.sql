-- uses: resolved_series, read_series_daily
WITH pairs AS (
    SELECT ext_site_id, mtype, list(point_id ORDER BY point_id) AS point_ids
    FROM resolved_series WHERE mtype IS NOT NULL GROUP BY ALL HAVING count(*) > 1
), shared AS (
    SELECT ext_site_id, mtype, ts, max(value) - min(value) AS spread
    FROM read_series_daily GROUP BY ALL HAVING count(value) > 1
)
SELECT ext_site_id, mtype, point_ids, count(spread) AS shared_days,
       max(spread) AS max_spread, avg(spread) AS mean_spread
FROM pairs LEFT JOIN shared USING (ext_site_id, mtype) GROUP BY ALL
