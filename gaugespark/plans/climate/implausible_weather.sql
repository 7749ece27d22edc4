-- uses: daily_values_upsert
WITH days AS (
    SELECT *, radians(latitude) AS p, 2 * pi() * dayofyear(date) / 365 AS j, 0.409 * sin(j - 1.39) AS d,
           if(p IS NULL, NULL, acos(greatest(-1, least(1, -tan(p) * tan(d))))) AS w,
           1440 / pi() * 0.082 * (1 + 0.033 * cos(j)) * (w * sin(p) * sin(d) + cos(p) * cos(d) * sin(w)) AS r_a
    FROM (SELECT station_id, date, 'v' || dataset_code AS code, value FROM daily_values_upsert WHERE isfinite(value))
    PIVOT (max(value) FOR code IN ('v15', 'v18', 'v20', 'v28', 'v34', 'v41', 'v44', 'v45', 'v46', 'v48', 'v52'))
    LEFT JOIN stations USING (station_id)
)
SELECT station_id, date, problem, value, bound
FROM days, LATERAL (
    VALUES ('temperatures_swapped', v18, -1, v20),
           ('vapour_pressure_negative', v28 * 0.1, -1, 0),
           ('dew_point_above_maximum', v48, 1, v18),
           ('highest_humidity_above_saturation', v44, 1, 100),
           ('mean_humidity_above_saturation', v46, 1, 100),
           ('humidities_swapped', v44, -1, v45),
           ('radiation_negative', v34, -1, 0),
           ('radiation_above_extraterrestrial', v34, 1, coalesce(r_a, 50)),
           ('sunshine_longer_than_day', v52, 1, least(24 * w / pi() + 0.5, 24)),
           ('highest_temperature_too_high', v18, 1, 60), ('highest_temperature_too_low', v18, -1, -90),
           ('lowest_temperature_too_high', v20, 1, 60), ('lowest_temperature_too_low', v20, -1, -90),
           ('vapour_pressure_too_high', v28 * 0.1, 1, 8),
           ('dew_point_too_high', v48, 1, 40), ('dew_point_too_low', v48, -1, -100),
           ('lowest_humidity_above_saturation', v45, 1, 100), ('lowest_humidity_negative', v45, -1, 0),
           ('highest_humidity_negative', v44, -1, 0), ('mean_humidity_negative', v46, -1, 0),
           ('sunshine_negative', v52, -1, 0),
           ('wind_negative', v41, -1, 0), ('wind_too_high', v41, 1, 115),
           ('rain_negative', v15, -1, 0), ('rain_too_high', v15, 1, 1900)
) checks (problem, value, side, bound)
WHERE sign(value - bound) = side
