-- uses: stripped_objects, site_external_ids
SELECT DISTINCT coalesce(o.own_id, s.ext_site_id) AS ext_site_id, mtype, object_id, o.site_id, variant_id
FROM stripped_objects o LEFT JOIN site_external_ids s ON s.site_id = o.site_id
WHERE coalesce(o.own_id, s.ext_site_id) IS NOT NULL
