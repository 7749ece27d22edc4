-- uses: readings
WITH numbered AS (
    SELECT point_id, ts, value, row_number() OVER record AS n,
           422 * ((t - lag(t) OVER record) / 3600e6) ** 0.475 AS most,
           value - lag(value) OVER record > most AS jumps, value < lag(value) OVER record - 2 AS drops,
           value - greatest(lag(value) OVER record, lag(value, 2) OVER record) > most AS too_steep
    FROM readings WHERE mtype = 'rainfall depth' AND value >= 0 WINDOW record AS (PARTITION BY point_id ORDER BY ts)
), excursions AS (
    SELECT a.point_id, a.n AS leaves, b.n AS returns
    FROM (SELECT *, n + unnest(if(drops, [2], [2, 3, 4, 5])) AS m FROM numbered WHERE jumps IS NOT TRUE) a
    JOIN numbered b ON b.point_id = a.point_id AND b.n = a.m AND b.value >= a.value - 2
    JOIN (SELECT *, n - unnest([1, 2, 3, 4]) AS m FROM numbered) x ON x.point_id = a.point_id AND x.m = a.n AND x.n < b.n
    GROUP BY ALL
    HAVING bool_and(x.value NOT BETWEEN least(a.value, b.value) - (2 + if(b.n - a.n > 2, abs(b.value - a.value), 0))
                                 AND greatest(a.value, b.value) + (2 + if(b.n - a.n > 2, abs(b.value - a.value), 0)))
), steps AS (
    SELECT point_id, ts, value, ts::DATE - lag(ts::DATE) OVER record AS days_apart,
           2 * value < lag(value) OVER record AND value + 0.3 < lag(value) OVER record AS emptied
    FROM numbered r
    WHERE NOT EXISTS (FROM excursions e WHERE e.point_id = r.point_id AND r.n > leaves AND r.n < returns)
      AND (too_steep IS NOT TRUE OR EXISTS (FROM excursions e WHERE e.point_id = r.point_id AND r.n = returns))
    WINDOW record AS (PARTITION BY point_id ORDER BY ts)
), levels AS (
    SELECT *, list_reduce(list(value) OVER (PARTITION BY point_id, filling ORDER BY ts),
                          lambda held, total: greatest(least(held, total + 0.3), total)) AS level
    FROM (SELECT *, count(*) FILTER (emptied) OVER (PARTITION BY point_id ORDER BY ts) AS filling FROM steps)
), amounts AS (
    SELECT *, CASE WHEN emptied THEN value WHEN days_apart IS NOT NULL
                   THEN greatest(value - lag(level) OVER (PARTITION BY point_id ORDER BY ts), 0) END AS amount
    FROM levels
)
SELECT point_id, ts::DATE AS date, sum(amount) AS rain, count(*) FILTER (emptied) AS emptied,
       sum(if(days_apart > 1, amount, 0)) AS accumulated_rain,
       max(if(days_apart > 1, days_apart, 0))::INT AS accumulated_days
FROM amounts GROUP BY 1, 2
