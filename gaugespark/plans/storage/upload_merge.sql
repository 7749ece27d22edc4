-- uses: merged_samples
SELECT point_id, count(*) AS row_count, count(*) FILTER (origin = 'inserted') AS inserted,
       count(*) FILTER (origin = 'updated') AS updated, max(ts) AS to_ts, sum(billionths) / 1e9 AS value_sum
FROM merged_samples GROUP BY point_id
