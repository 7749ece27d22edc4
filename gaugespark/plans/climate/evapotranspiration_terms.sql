-- Every FAO-56 term for every day with both temperatures, three times over: using all instruments,
-- only the standard ones, and only the temperatures.
-- uses: station_days
WITH geometry AS (
    SELECT *, v18 AS t_max, v20 AS t_min, (v18 + v20) / 2 AS t_mean, radians(latitude) AS p,
           0.409 * sin(2 * pi() * dayofyear(date) / 365 - 1.39) AS d,
           if(p IS NULL, NULL, acos(greatest(-1, least(1, -tan(p) * tan(d))))) AS w,
           24 * w / pi() AS daylight_hours,
           1440 / pi() * 0.082 * (1 + 0.033 * cos(2 * pi() * dayofyear(date) / 365))
               * (w * sin(p) * sin(d) + cos(p) * cos(d) * sin(w)) AS r_a,
           101.3 * pow((293 - 0.0065 * elevation) / 293, 5.26) AS pressure, 0.000665 * pressure AS gamma,
           0.6108 * exp(17.27 * v18 / (v18 + 237.3)) AS e_max, 0.6108 * exp(17.27 * v20 / (v20 + 237.3)) AS e_min,
           (e_max + e_min) / 2 AS e_s,
           4098 * 0.6108 * exp(17.27 * t_mean / (t_mean + 237.3)) / pow(t_mean + 237.3, 2) AS slope,
           sqrt(if(v18 >= v20, v18 - v20, NULL)) AS root_range
    FROM station_days LEFT JOIN stations USING (station_id) WHERE v18 IS NOT NULL AND v20 IS NOT NULL
), sourced AS (
    SELECT *,
           CASE WHEN instruments <> 'temperature' AND v28 IS NOT NULL THEN 'measured'
                WHEN instruments <> 'all' THEN 'temperature'
                WHEN v48 IS NOT NULL THEN 'dew_point'
                WHEN v44 + v45 IS NOT NULL THEN 'humidity_range'
                WHEN v46 IS NOT NULL THEN 'humidity_mean' ELSE 'temperature' END AS e_a_source,
           CASE WHEN instruments <> 'temperature' AND v34 IS NOT NULL THEN 'measured'
                WHEN instruments = 'all' AND v52 IS NOT NULL THEN 'sunshine' ELSE 'temperature' END AS r_s_source,
           if(instruments = 'all' AND v41 IS NOT NULL, 'measured', 'default') AS u_2_source
    FROM (SELECT *, unnest(['all', 'standard', 'temperature']) AS instruments FROM geometry)
), inputs AS (
    SELECT *,
           CASE e_a_source WHEN 'measured' THEN 0.1 * v28
                WHEN 'dew_point' THEN 0.6108 * exp(17.27 * v48 / (v48 + 237.3))
                WHEN 'humidity_range' THEN (e_min * v44 + e_max * v45) / 200 WHEN 'humidity_mean' THEN e_s * v46 / 100
                ELSE e_min END AS e_a,
           CASE r_s_source WHEN 'measured' THEN v34
                WHEN 'sunshine' THEN (0.25 + 0.5 * v52 / nullif(daylight_hours, 0)) * r_a
                ELSE 0.16 * root_range * r_a END AS r_s,
           if(u_2_source = 'measured', v41 * 4.87 / ln(67.8 * 10 - 5.42), 2) AS u_2,
           r_s / nullif((0.75 + 0.00002 * elevation) * r_a, 0) AS clearness
    FROM sourced
)
SELECT *,
       0.77 * r_s - 4.903e-9 * (pow(t_max + 273.16, 4) + pow(t_min + 273.16, 4)) / 2
           * (0.34 - 0.14 * sqrt(if(e_a >= 0, e_a, NULL))) * (1.35 * if(clearness > 1, 1, clearness) - 0.35) AS r_n,
       (0.408 * slope * r_n + gamma * 900 / (t_mean + 273) * u_2 * (e_s - e_a))
           / (slope + gamma * (1 + 0.34 * u_2)) AS eto_fao,
       0.0023 * (t_mean + 17.8) * root_range * 0.408 * r_a AS eto_hargreaves
FROM inputs
