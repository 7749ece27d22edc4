-- uses: point_mtypes
SELECT point_id, site_id, easting AS x, northing AS y FROM point_mtypes JOIN site_locations USING (site_id)
WHERE mtype = 'rainfall' AND easting IS NOT NULL AND northing IS NOT NULL
