-- uses: readings
WITH lines AS (
    SELECT point_id, ts, t, value, lead(t) OVER record AS next_t,
           (lead(value) OVER record - value) / (next_t - t) AS slope
    FROM readings WHERE mtype = 'flow' WINDOW record AS (PARTITION BY point_id ORDER BY t)
    QUALIFY next_t - t <= 86400e6
), pieces AS (
    SELECT *, greatest(t, epoch_us(date)) - t AS a, least(next_t, epoch_us(date + 1)) - t AS b
    FROM (SELECT *, unnest([ts::DATE, ts::DATE + 1]) AS date FROM lines)
)
SELECT point_id, date, sum(b - a) / 1e6 AS covered_seconds,
       sum((value + slope * a + value + slope * b) / 2 * (b - a) / 1e6) AS volume, volume / covered_seconds AS mean_flow
FROM pieces WHERE b > a GROUP BY point_id, date
