-- uses: readings
WITH intervals AS (
    SELECT point_id, lag(ts) OVER record AS gap_start, ts AS gap_end, t - lag(t) OVER record AS length
    FROM readings WINDOW record AS (PARTITION BY point_id ORDER BY t) QUALIFY length IS NOT NULL
), usual AS (
    SELECT point_id, list(length ORDER BY length)[(count(*) + 1) // 2] AS usual FROM intervals GROUP BY point_id
)
SELECT point_id, gap_start, gap_end, length / 1e6 AS gap_seconds, u.usual / 1e6 AS usual_seconds
FROM intervals JOIN usual u USING (point_id) WHERE length > 3 * u.usual
