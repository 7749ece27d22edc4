-- uses: site_claims, stripped_objects
WITH RECURSIVE holders AS (
    SELECT ext_site_id, site_id FROM site_claims
    UNION
    SELECT own_id, site_id FROM stripped_objects WHERE own_id IS NOT NULL AND site_id IN (SELECT site_id FROM sites)
), reached (site_id, other) AS (
    SELECT site_id, site_id FROM sites
    UNION
    SELECT r.site_id, b.site_id
    FROM reached r JOIN holders a ON a.site_id = r.other JOIN holders b ON b.ext_site_id = a.ext_site_id
)
SELECT site_id, min(other) AS group_site_id, count(*) AS group_size FROM reached GROUP BY site_id
