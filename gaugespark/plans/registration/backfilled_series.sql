-- What each backfilled series holds, apart from its new point id.
-- uses: registered_series, read_series_daily
SELECT request_id, n.mtype, count(value) AS row_count, min(ts) AS from_ts, max(ts) AS to_ts,
       min(value) AS min_value, max(value) AS max_value
FROM registered_series n JOIN add_requests r USING (request_id)
LEFT JOIN read_series_daily d ON d.ext_site_id = r.ext_site_id AND d.point_id = r.ref_point_id AND value IS NOT NULL
GROUP BY ALL
