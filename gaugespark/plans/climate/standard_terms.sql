-- uses: evapotranspiration_terms
SELECT * FROM evapotranspiration_terms WHERE instruments = 'standard' AND date BETWEEN '2000-01-01' AND '2015-12-31'
