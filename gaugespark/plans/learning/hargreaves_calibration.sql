-- uses: standard_terms
WITH days AS (
    SELECT station_id, eto_hargreaves AS x, eto_fao AS y FROM standard_terms
    WHERE eto_hargreaves + eto_fao + v28 + v34 IS NOT NULL
), lines AS (
    SELECT station_id, count(*) AS day_count, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM days GROUP BY station_id HAVING count(*) >= 30 AND count(DISTINCT x) > 1
)
SELECT station_id, day_count, intercept, slope, avg(x - y) AS bias, sqrt(avg((x - y) ** 2)) AS rmse_before,
       sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse_after
FROM days JOIN lines USING (station_id) GROUP BY ALL
