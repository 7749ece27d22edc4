-- uses: standard_terms
SELECT station_id, date, t_mean, pressure, gamma, e_s, slope, e_a, daylight_hours, r_a, r_s, u_2,
       v28 IS NULL AS e_a_estimated, v34 IS NULL AS r_s_estimated
FROM standard_terms
