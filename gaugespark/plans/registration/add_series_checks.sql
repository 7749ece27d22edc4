-- uses: resolved_series
WITH located AS (
    SELECT r.*, lower(new_mtype) AS mtype, c.site_id
    FROM add_requests r
    LEFT JOIN resolved_series c ON c.ext_site_id = r.ext_site_id AND c.point_id = ref_point_id AND new_mtype IS NOT NULL
)
SELECT request_id,
       CASE WHEN ext_site_id IS NULL OR ref_point_id IS NULL OR new_mtype IS NULL THEN 'incomplete'
            WHEN site_id IS NULL THEN 'wrong_point'
            WHEN EXISTS (FROM resolved_series c
                         WHERE c.mtype = r.mtype AND (c.ext_site_id = r.ext_site_id OR c.site_id = r.site_id))
                THEN 'name_taken'
            WHEN EXISTS (FROM located e
                         WHERE e.request_id < r.request_id AND e.site_id IS NOT NULL AND e.mtype = r.mtype
                           AND (e.ext_site_id = r.ext_site_id OR e.site_id = r.site_id))
                THEN 'repeat'
            ELSE 'accepted' END AS verdict,
       site_id
FROM located r
