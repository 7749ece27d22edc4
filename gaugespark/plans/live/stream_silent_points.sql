SELECT point_id, ts AS last_seen, lead(ts) OVER (PARTITION BY point_id ORDER BY ts) AS resumed_ts
FROM (SELECT DISTINCT point_id, ts FROM samples)
QUALIFY coalesce(resumed_ts, max(ts) OVER ()) > ts + INTERVAL 48 HOUR
