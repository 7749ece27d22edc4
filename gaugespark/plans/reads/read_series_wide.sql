-- uses: read_series_batch
WITH long AS (
    SELECT * REPLACE (coalesce(mtype, '') AS mtype) FROM read_series_batch
    WHERE request_id IN (SELECT request_id FROM read_requests WHERE wide)
), clashing AS (
    SELECT request_id FROM long GROUP BY request_id, ext_site_id, mtype, ts HAVING count(*) > 1
)
SELECT request_id, ts, list(ext_site_id || '__' || mtype ORDER BY ext_site_id, mtype) AS labels,
       list(value ORDER BY ext_site_id, mtype) AS cells
FROM (SELECT DISTINCT request_id, ts FROM long)
JOIN (SELECT DISTINCT request_id, ext_site_id, mtype FROM long) USING (request_id)
LEFT JOIN long USING (request_id, ext_site_id, mtype, ts)
WHERE request_id NOT IN (SELECT request_id FROM clashing)
GROUP BY request_id, ts
