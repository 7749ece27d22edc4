-- uses: readings, located_gauges
WITH totals AS (
    SELECT point_id, ts::DATE AS date, sum(value) AS total FROM readings WHERE value >= 0 GROUP BY ALL
), nodes AS (
    SELECT point_id, (x // 5000 + east.step) * 5000 AS easting, (y // 5000 + north.step) * 5000 AS northing,
           sqrt((easting - x) ** 2 + (northing - y) ** 2) AS metres
    FROM located_gauges, range(-5, 6) east (step), range(-5, 6) north (step) WHERE metres <= 20000
)
SELECT easting, northing, date, count(*) AS gauge_count, min(metres) AS nearest_metres,
       sum(total / greatest(metres, 1) ** 2) / sum(1 / greatest(metres, 1) ** 2) AS rainfall
FROM nodes JOIN totals USING (point_id) GROUP BY ALL
