-- uses: daily_flows
WITH weeks AS (
    SELECT *, if(count(*) OVER week = 7, avg(value) OVER week, NULL) AS week_mean
    FROM (SELECT *, (year(date) - if(month(date) < 7, 1, 0))::INTEGER AS water_year FROM daily_flows)
    WINDOW week AS (PARTITION BY ext_site_id, point_id, water_year ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)
)
SELECT ext_site_id, point_id, water_year, count(*) AS day_count, avg(value) AS mean_flow, max(value) AS peak_flow,
       first(date ORDER BY value DESC, date) AS peak_date, min(week_mean) AS low_7day
FROM weeks GROUP BY ALL
