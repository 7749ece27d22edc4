-- uses: evapotranspiration_terms
SELECT station_id, date, max(eto_fao) FILTER (instruments = 'all') AS eto,
       max(eto_fao) FILTER (instruments = 'temperature') AS eto_temperature_only
FROM evapotranspiration_terms GROUP BY ALL
