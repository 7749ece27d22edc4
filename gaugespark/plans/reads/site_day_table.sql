-- uses: read_series_daily
SELECT ext_site_id, ts::DATE AS date,
       arg_min(value, point_id) FILTER (mtype = 'flow') AS flow,
       arg_min(value, point_id) FILTER (mtype = 'water level') AS water_level,
       arg_min(value, point_id) FILTER (mtype = 'rainfall') AS rainfall
FROM read_series_daily WHERE mtype IN ('flow', 'water level', 'rainfall') GROUP BY ALL
