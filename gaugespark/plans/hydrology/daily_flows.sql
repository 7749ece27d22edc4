-- uses: read_series_daily
SELECT ext_site_id, point_id, ts::DATE AS date, value FROM read_series_daily WHERE mtype = 'flow' AND value IS NOT NULL
