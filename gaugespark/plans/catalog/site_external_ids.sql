-- uses: site_claims
SELECT * FROM site_claims QUALIFY site_id = min(site_id) OVER (PARTITION BY ext_site_id)
