-- uses: readings, point_mtypes
WITH gauges AS (
    SELECT f.point_id, min(l.point_id) AS level_point_id
    FROM point_mtypes f LEFT JOIN point_mtypes l ON l.site_id = f.site_id AND l.mtype = 'water level'
    WHERE f.mtype = 'flow' GROUP BY f.point_id
)
SELECT f.point_id, f.ts, f.value AS flow, level_point_id, if(f.t - l.t <= 21600e6, l.ts, NULL) AS level_ts,
       if(f.t - l.t <= 21600e6, l.value, NULL) AS water_level
FROM readings f JOIN gauges USING (point_id) ASOF LEFT JOIN readings l ON l.point_id = level_point_id AND f.t >= l.t
