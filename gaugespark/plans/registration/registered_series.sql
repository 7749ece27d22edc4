-- What a registration stores for each accepted request, apart from the new ids, which the registry chooses.
-- uses: add_series_checks, stripped_objects
WITH planned AS (
    SELECT r.*, o.site_id, o.variant_id, o.notes, o.own_id, p.unit,
           (SELECT min(v.object_id) FROM stripped_objects v
            WHERE v.site_id = o.site_id AND v.mtype = lower(r.new_mtype) AND v.own_id IS NOT DISTINCT FROM o.own_id
              AND NOT EXISTS (FROM points q WHERE q.object_id = v.object_id)) AS vacant_id,
           (SELECT coalesce(max(tree_index), 0) FROM objects t WHERE t.site_id = o.site_id) AS top
    FROM add_requests r JOIN add_series_checks USING (request_id)
    JOIN points p ON p.point_id = r.ref_point_id JOIN stripped_objects o USING (object_id)
    WHERE verdict = 'accepted'
)
SELECT request_id, ext_site_id, lower(new_mtype) AS mtype, n.site_id,
       if(vacant_id IS NULL, n.variant_id, v.variant_id) AS variant_id,
       if(vacant_id IS NULL, top + row_number() OVER (PARTITION BY n.site_id, vacant_id IS NULL ORDER BY request_id),
          v.tree_index)::INTEGER AS tree_index,
       if(vacant_id IS NULL, n.notes, v.notes) AS notes, unit, vacant_id IS NOT NULL AS reused
FROM planned n LEFT JOIN objects v ON v.object_id = n.vacant_id
