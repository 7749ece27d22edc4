-- uses: daily_values_upsert
WITH dry AS (
    SELECT *, date - (row_number() OVER (PARTITION BY station_id ORDER BY date))::INTEGER AS spell
    FROM daily_values_upsert WHERE dataset_code = 15 AND value >= 0 AND value < 1
)
SELECT station_id, min(date) AS start_date, max(date) AS end_date, count(*) AS day_count, sum(value) AS rain_total
FROM dry GROUP BY station_id, spell HAVING count(*) >= 15
