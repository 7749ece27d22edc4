-- uses: readings, point_mtypes, catchment_rainfall
WITH flows AS (
    SELECT point_id, ts::DATE AS date, avg(value) AS flow FROM readings WHERE mtype = 'flow' AND value >= 0 GROUP BY ALL
), months AS (
    SELECT point_id, date_trunc('month', date)::DATE AS month_start, site_id, count(*) AS day_count,
           sum(rainfall) AS rain, sum(flow * 86.4 / area_km2) AS runoff
    FROM flows JOIN point_mtypes USING (point_id) JOIN catchment_rainfall USING (site_id, date) GROUP BY ALL
)
SELECT *, if(rain >= 0.0005, runoff / rain, NULL) AS runoff_ratio,
       if(sum(rain) OVER point >= 0.0005, sum(runoff) OVER point / sum(rain) OVER point, NULL) AS record_ratio
FROM months WINDOW point AS (PARTITION BY point_id)
