-- uses: station_days
SELECT station_id, date, v18 AS t_max, v20 AS t_min, v34 AS r_s, v28 * 0.1 AS e_a
FROM station_days WHERE date BETWEEN '2000-01-01' AND '2015-12-31' AND v18 IS NOT NULL AND v20 IS NOT NULL
