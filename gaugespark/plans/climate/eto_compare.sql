-- uses: standard_terms
SELECT station_id, date, eto_fao, eto_hargreaves FROM standard_terms
