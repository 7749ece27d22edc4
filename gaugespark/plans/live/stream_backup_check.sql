WITH sensors AS (
    SELECT object_id, point_id, ts, value, point_id = main_point_id AS is_main
    FROM samples
    JOIN (SELECT *, min(point_id) OVER (PARTITION BY object_id) AS main_point_id FROM points) USING (point_id)
    WHERE isfinite(value)
)
SELECT object_id, b.point_id AS backup_point_id, m.ts AS main_ts, m.value AS main_value, b.ts AS backup_ts,
       b.value AS backup_value, b.value - m.value AS difference
FROM sensors m JOIN sensors b USING (object_id)
WHERE m.is_main AND NOT b.is_main AND abs(epoch_us(b.ts) - epoch_us(m.ts)) <= 120e6
