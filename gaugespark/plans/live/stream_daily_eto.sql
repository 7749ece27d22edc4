-- uses: evapotranspiration_terms
SELECT station_id, date, eto_fao, eto_hargreaves FROM evapotranspiration_terms WHERE instruments = 'standard'
