-- uses: daily_flows
WITH thresholds AS (
    SELECT ext_site_id, point_id, list(value ORDER BY value DESC)[(3 * count(*) + 3) // 4] AS threshold
    FROM daily_flows WHERE value >= 0 GROUP BY ALL
), low AS (
    SELECT *, date - (row_number() OVER (PARTITION BY ext_site_id, point_id ORDER BY date))::INTEGER AS spell
    FROM daily_flows JOIN thresholds USING (ext_site_id, point_id) WHERE value >= 0 AND value < threshold
)
SELECT ext_site_id, point_id, min(date) AS start_date, max(date) AS end_date, count(*) AS day_count, threshold,
       min(value) AS lowest_flow, sum(threshold - value) * 86400 AS deficit
FROM low GROUP BY ext_site_id, point_id, threshold, spell HAVING count(*) >= 5
