-- uses: resolved_series, record_period
SELECT point_id,
       CASE WHEN point_id NOT IN (SELECT point_id FROM points) THEN 'unknown_point'
            WHEN o.object_id IS NULL THEN 'unknown_object'
            WHEN s.site_id IS NULL THEN 'unknown_site'
            ELSE 'site_without_id' END AS reason,
       coalesce(row_count, 0) AS row_count, to_ts
FROM points p FULL JOIN record_period USING (point_id)
LEFT JOIN objects o ON o.object_id = p.object_id
LEFT JOIN sites s ON s.site_id = o.site_id
WHERE point_id NOT IN (SELECT point_id FROM resolved_series)
