-- uses: series_csv_import, resolved_series
SELECT line_id, status, ts, value, count(point_id) AS points, min(point_id) AS point_id
FROM series_csv_import l LEFT JOIN resolved_series c ON c.ext_site_id = l.ext_site_id AND c.mtype = lower(l.mtype)
GROUP BY ALL
