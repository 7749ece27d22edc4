SELECT point_id, min(ts) AS from_ts, max(ts) AS to_ts, count(*) AS row_count FROM samples GROUP BY point_id
