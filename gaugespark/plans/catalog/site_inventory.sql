-- uses: series_catalog
SELECT ext_site_id, list_sort(list_distinct(list(mtype))) AS mtypes, count(*) AS point_count,
       count(*) - count(from_ts) AS empty_points, count(DISTINCT site_id) AS site_count,
       min(from_ts) AS from_ts, max(to_ts) AS to_ts
FROM series_catalog GROUP BY ext_site_id
