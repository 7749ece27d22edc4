-- uses: readings
WITH sliced AS (
    SELECT *, (100 * (t - min(t) OVER point)::HUGEINT
               // (max(t) OVER point - min(t) OVER point + 1))::INTEGER AS slice_no
    FROM readings WINDOW point AS (PARTITION BY point_id)
)
SELECT point_id, slice_no, count(*) AS reading_count, min(ts) AS first_ts, arg_min(value, t) AS start_value,
       max(ts) AS last_ts, arg_max(value, t) AS end_value, min(value) AS min_value, max(value) AS max_value
FROM sliced GROUP BY ALL
