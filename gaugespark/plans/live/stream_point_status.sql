SELECT point_id, min(ts) AS from_ts, max(ts) AS to_ts, count(*) AS row_count,
       max(ts) FILTER (isfinite(value)) AS latest_ts,
       last(value ORDER BY ts, value) FILTER (isfinite(value)) AS latest_value
FROM samples GROUP BY point_id
