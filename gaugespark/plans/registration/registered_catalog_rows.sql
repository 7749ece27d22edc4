-- The catalog rows of newly registered points, apart from the new ids. A copy is listed wherever its template is.
-- uses: registered_series, resolved_series
SELECT request_id, c.ext_site_id, n.mtype, n.site_id, n.variant_id, new_mtype AS point_name
FROM registered_series n JOIN add_requests r USING (request_id) JOIN resolved_series c ON c.point_id = r.ref_point_id
