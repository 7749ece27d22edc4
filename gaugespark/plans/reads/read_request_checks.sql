WITH filled AS (
    SELECT request_id, from_date, to_date,
           try_strptime(from_date, '%Y-%m-%d') AS start_ts, try_strptime(to_date, '%Y-%m-%d') AS end_ts,
           coalesce(resample_code, 'D') AS resample_code, coalesce(n_periods, 1) AS n_periods,
           coalesce(val_round, 3) AS val_round
    FROM read_requests
), judged AS (
    SELECT *, CASE WHEN from_date IS DISTINCT FROM strftime(start_ts, '%Y-%m-%d')
                     OR to_date IS DISTINCT FROM strftime(end_ts, '%Y-%m-%d') THEN 'bad_date'
                   WHEN resample_code NOT IN ('T', 'min', 'H', 'D', 'W', 'M', 'Q', 'A', 'Y') THEN 'bad_code'
                   WHEN n_periods < 1 THEN 'bad_period'
                   WHEN val_round NOT BETWEEN 0 AND 9 THEN 'bad_round'
                   ELSE 'ok' END AS verdict
    FROM filled
)
SELECT request_id, verdict,
       if(verdict = 'ok', COLUMNS('^(start_ts|end_ts|resample_code|n_periods|val_round)$'), NULL) AS '\1'
FROM judged
