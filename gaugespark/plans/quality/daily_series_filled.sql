-- uses: read_series_daily
WITH known AS (
    SELECT *, ts::DATE AS date FROM read_series_daily WHERE value IS NOT NULL AND mtype IS DISTINCT FROM 'rainfall'
), calendar AS (
    SELECT ext_site_id, mtype, point_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM known GROUP BY ext_site_id, mtype, point_id
)
SELECT c.*,
       CASE WHEN a.date = b.date THEN a.value
            WHEN b.date - a.date <= 8 THEN a.value + (b.value - a.value) * (c.date - a.date) / (b.date - a.date)
       END AS value,
       CASE WHEN a.date = b.date THEN 'measured' WHEN b.date - a.date <= 8 THEN 'filled' ELSE 'missing' END AS status
FROM calendar c
ASOF JOIN known a ON a.ext_site_id = c.ext_site_id AND a.point_id = c.point_id AND c.date >= a.date
ASOF JOIN known b ON b.ext_site_id = c.ext_site_id AND b.point_id = c.point_id AND c.date <= b.date
