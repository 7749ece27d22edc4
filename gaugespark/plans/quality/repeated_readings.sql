SELECT point_id, ts, count(*) AS row_count, count(DISTINCT [value]) > 1 AS conflicting,
       min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
FROM samples GROUP BY point_id, ts HAVING count(*) > 1
