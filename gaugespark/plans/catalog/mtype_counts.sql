SELECT name AS mtype, count(site_id) AS object_count,
       row_number() OVER (ORDER BY count(site_id) DESC, name) AS sort_order
FROM objects WHERE name IS NOT NULL GROUP BY name
