-- uses: evapotranspiration_terms
SELECT station_id, date, t_max, t_min, e_a, e_a_source, r_s, r_s_source, u_2, u_2_source
FROM evapotranspiration_terms WHERE instruments = 'all'
