-- uses: standard_terms
SELECT station_id, date, r_n, eto_fao AS eto FROM standard_terms
