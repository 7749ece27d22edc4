SELECT date_trunc('month', ts)::DATE AS month_start, count(*) AS row_count, count(*) - count(value) AS null_values,
       count(DISTINCT point_id) AS point_count, min(ts) AS first_ts, max(ts) AS last_ts,
       min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
FROM samples GROUP BY ALL
