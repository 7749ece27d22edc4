-- uses: daily_flows
WITH sorted AS (
    SELECT ext_site_id, point_id, list(value ORDER BY value DESC) AS flows, count(*) AS day_count,
           unnest([1, 5, 10, 25, 50, 75, 90, 95, 99]) AS exceeded_percent
    FROM daily_flows GROUP BY ext_site_id, point_id
)
SELECT ext_site_id, point_id, exceeded_percent, flows[(exceeded_percent * day_count + 99) // 100] AS flow, day_count
FROM sorted
