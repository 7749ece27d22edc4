-- uses: series_catalog
SELECT * FROM series_catalog
