SELECT point_id, object_id, lower(o.name) AS mtype, site_id, variant_id FROM points JOIN objects o USING (object_id)
