-- uses: point_mtypes
WITH wet AS (
    SELECT point_id, ts, value, ts > lag(ts) OVER (PARTITION BY point_id ORDER BY ts) + INTERVAL 6 HOUR AS starts
    FROM samples JOIN point_mtypes USING (point_id) WHERE mtype = 'rainfall' AND isfinite(value) AND value > 0
), storms AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY point_id ORDER BY ts) AS storm FROM wet
)
SELECT point_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS wet_rows, sum(value) AS depth,
       max(value) AS peak_value
FROM storms GROUP BY point_id, storm
