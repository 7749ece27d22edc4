-- uses: exact_samples
WITH tiered AS (SELECT *, unnest(['hour', 'day', 'month']) AS tier FROM exact_samples WHERE isfinite(value))
SELECT tier, point_id, date_trunc(tier, ts) AS ts, count(*) AS value_count, sum(billionths) / 1e9 AS value_sum,
       min(value) AS min_value, max(value) AS max_value, sum(billionths) / 1e9 / count(*) AS mean_value
FROM tiered GROUP BY 1, 2, 3
