-- uses: point_mtypes
WITH labelled AS (
    SELECT unnest(['mtype_month', 'mtype', 'month', 'total']) AS grain, coalesce(mtype, 'unknown') AS name,
           ts, value, point_id, site_id
    FROM samples LEFT JOIN point_mtypes USING (point_id)
)
SELECT grain, if(contains(grain, 'mtype'), name, 'all') AS mtype,
       if(contains(grain, 'month'), strftime(ts, '%Y-%m'), 'all') AS year_month,
       count(*) AS row_count, count(*) - count(value) AS null_values,
       count(DISTINCT point_id) AS point_count, count(DISTINCT site_id) AS site_count
FROM labelled GROUP BY ALL
