-- uses: readings
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY t)
            - row_number() OVER (PARTITION BY point_id, value ORDER BY t) AS run
    FROM readings
)
SELECT point_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS reading_count, value
FROM runs WHERE value <> 0 GROUP BY point_id, value, run HAVING count(*) >= 12
