-- uses: point_mtypes
WITH flows AS (
    SELECT is_past, point_id, ts::DATE AS date, avg(value) AS flow
    FROM (
        SELECT is_past, point_id, ts, max(value) AS value
        FROM (SELECT false AS is_past, * FROM samples UNION ALL SELECT true, * FROM sample_history)
        JOIN point_mtypes USING (point_id) WHERE mtype = 'flow' AND isfinite(value) GROUP BY ALL
    ) WHERE value >= 0 GROUP BY ALL
), peers AS (
    SELECT c.point_id, c.date, p.flow AS peer, abs(dayofyear(c.date) - dayofyear(p.date)) AS d
    FROM flows c JOIN flows p USING (point_id) WHERE NOT c.is_past AND p.is_past AND least(d, 365 - d) <= 7
)
SELECT point_id, date, flow, count(peer) AS peer_count, median(peer) AS normal_flow,
       100 * (count(*) FILTER (peer < flow AND abs(peer - flow) > 1e-9) + count(*) FILTER (abs(peer - flow) <= 1e-9) / 2)
           / nullif(count(peer), 0) AS flow_percentile
FROM flows LEFT JOIN peers USING (point_id, date) WHERE NOT is_past GROUP BY point_id, date, flow
