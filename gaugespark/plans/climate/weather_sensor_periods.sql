WITH steps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY station_id, dataset_code ORDER BY date) AS step
    FROM (SELECT DISTINCT station_id, dataset_code, date FROM daily_values WHERE isfinite(value))
), periods AS (
    SELECT *, count(*) FILTER (step > 7) OVER (PARTITION BY station_id, dataset_code ORDER BY date) AS period FROM steps
)
SELECT station_id, dataset_code, min(date) AS start_date, max(date) AS end_date, count(*) AS day_count,
       max(date) - min(date) + 1 - count(*) AS missing_days
FROM periods GROUP BY station_id, dataset_code, period
