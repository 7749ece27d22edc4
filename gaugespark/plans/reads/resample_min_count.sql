-- uses: read_series_daily
SELECT * FROM read_series_daily QUALIFY count(value) OVER (PARTITION BY ext_site_id, point_id) >= 30
