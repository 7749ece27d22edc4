-- uses: site_claims, site_external_ids, stripped_objects
WITH lost AS (
    SELECT c.*, w.site_id AS winner_site_id, c.site_id IN (SELECT site_id FROM site_external_ids) AS has_other_id
    FROM site_claims c JOIN site_external_ids w USING (ext_site_id)
    WHERE c.site_id <> w.site_id
)
SELECT *, (SELECT count(*) FROM stripped_objects o
           WHERE o.site_id = lost.site_id AND own_id IS NULL AND NOT has_other_id) AS hidden_objects
FROM lost
