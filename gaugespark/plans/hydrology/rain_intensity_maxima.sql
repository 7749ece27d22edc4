-- uses: readings
WITH totals AS (
    SELECT point_id, ts, sum(billionths) OVER (PARTITION BY point_id ORDER BY ts) AS total
    FROM readings WHERE mtype = 'rainfall' AND value >= 0
), windows AS (
    SELECT e.point_id, e.ts, duration_hours, e.total - coalesce(s.total, 0) AS depth
    FROM (SELECT *, unnest([1, 6, 24, 72]) AS duration_hours FROM totals) e
    ASOF LEFT JOIN totals s ON s.point_id = e.point_id AND e.ts - to_hours(duration_hours) >= s.ts
)
SELECT point_id, year(ts)::INTEGER AS rain_year, duration_hours, max(w.depth) / 1e9 AS depth,
       first(ts ORDER BY w.depth DESC, ts) AS end_ts
FROM windows w GROUP BY ALL
