-- uses: add_series_restart
SELECT * FROM add_series_restart
