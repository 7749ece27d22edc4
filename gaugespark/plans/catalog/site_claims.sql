-- uses: stripped_sites
SELECT regexp_extract(upper(name), '^[A-Z]+[0-9]+/[0-9]+') AS ext_site_id, site_id, 'well' AS kind
FROM stripped_sites
WHERE ext_id IS DISTINCT FROM '' AND regexp_matches(upper(name), '^[A-Z]+[0-9]+/[0-9]+')
UNION ALL
SELECT ext_id, site_id, 'numeric' FROM stripped_sites WHERE regexp_matches(ext_id, '^[0-9]')
