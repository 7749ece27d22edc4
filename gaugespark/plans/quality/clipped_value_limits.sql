-- uses: point_mtypes
WITH RECURSIVE kept AS (
    SELECT 0 AS pass, point_id, value FROM samples LEFT JOIN point_mtypes USING (point_id)
    WHERE isfinite(value) AND mtype IS DISTINCT FROM 'rainfall'
    UNION ALL
    SELECT pass + 1, point_id, value FROM kept WHERE pass < 10 WINDOW point AS (PARTITION BY point_id)
    QUALIFY abs(value - avg(value) OVER point) <= 4 * stddev_pop(value) OVER point + 1e-9
), passes AS (
    SELECT point_id, pass, count(*) AS n, avg(value) AS mean, min(value) AS low, max(value) AS high
    FROM kept GROUP BY ALL
)
SELECT point_id, (count(DISTINCT n) - 1)::INTEGER AS rounds, min(n) AS kept_count, max(n) - min(n) AS removed_count,
       arg_max(mean, pass) AS mean_value, max(low) AS min_value, min(high) AS max_value
FROM passes GROUP BY point_id
