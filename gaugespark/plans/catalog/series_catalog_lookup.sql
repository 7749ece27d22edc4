-- uses: series_catalog
SELECT request_id, c.*
FROM (SELECT request_id, [lower(m) FOR m IN mtypes] AS mtypes, ext_site_ids FROM read_requests) r
JOIN series_catalog c
  ON (r.mtypes IS NULL OR list_contains(r.mtypes, c.mtype))
 AND (r.ext_site_ids IS NULL OR list_contains(r.ext_site_ids, c.ext_site_id))
