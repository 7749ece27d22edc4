-- uses: point_mtypes
WITH flows AS (
    SELECT point_id, ts, value FROM samples JOIN point_mtypes USING (point_id) WHERE mtype = 'flow' AND isfinite(value)
), thresholds AS (
    SELECT point_id, list(value ORDER BY value)[(95 * count(*) + 99) // 100] AS threshold FROM flows GROUP BY point_id
)
SELECT point_id, date_trunc('hour', ts) AS hour_start, threshold, count(*) AS rows_above, min(ts) AS first_ts,
       max(value) AS peak_flow
FROM flows JOIN thresholds USING (point_id) WHERE value > threshold GROUP BY ALL
