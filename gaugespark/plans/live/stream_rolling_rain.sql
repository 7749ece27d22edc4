-- uses: point_mtypes
WITH windows AS (
    SELECT point_id, value, time_bucket(INTERVAL 6 HOUR, ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM samples JOIN point_mtypes USING (point_id) WHERE mtype = 'rainfall' AND isfinite(value) AND value >= 0
)
SELECT point_id, window_start, window_start + INTERVAL 24 HOUR AS window_end,
       count(*) AS value_count, sum(value) AS depth
FROM windows GROUP BY ALL
