-- The mean of each code per station and day, as v18, v20 and so on.
SELECT * FROM (SELECT station_id, date, 'v' || dataset_code AS code, value FROM daily_values WHERE isfinite(value))
PIVOT (avg(value) FOR code IN ('v15', 'v18', 'v20', 'v28', 'v34', 'v41', 'v44', 'v45', 'v46', 'v48', 'v52'))
