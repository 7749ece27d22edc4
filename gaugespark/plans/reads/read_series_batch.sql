-- uses: read_request_checks, series_catalog_lookup, exact_samples
WITH reads AS (
    SELECT *, CASE resample_code WHEN 'H' THEN to_hours(n_periods) WHEN 'D' THEN to_days(n_periods)
                   WHEN 'W' THEN to_days(7 * n_periods) WHEN 'M' THEN to_months(n_periods)
                   WHEN 'Q' THEN to_months(3 * n_periods) WHEN 'A' THEN to_years(n_periods)
                   WHEN 'Y' THEN to_years(n_periods) ELSE to_minutes(n_periods) END AS step
    FROM read_request_checks JOIN series_catalog_lookup USING (request_id)
    JOIN (SELECT request_id, min_count FROM read_requests) USING (request_id)
    WHERE verdict = 'ok' AND to_ts > coalesce(start_ts, '-infinity') AND from_ts < coalesce(end_ts, 'infinity')
), buckets AS (
    SELECT request_id, ext_site_id, mtype, point_id, time_bucket(step, ts, TIMESTAMP '1900-01-01') AS ts,
           val_round, min_count, sum(billionths) AS total,
           if(mtype = 'rainfall', 1, count(billionths)) * (10 ** (9 - val_round))::BIGINT AS unit
    FROM reads JOIN exact_samples USING (point_id)
    WHERE ts BETWEEN coalesce(start_ts, '-infinity') AND coalesce(end_ts, 'infinity')
    GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT request_id, ext_site_id, mtype, point_id, ts,
       sign(total) * ((2 * abs(total) + unit) // (2 * unit)) / 10 ** val_round AS value
FROM buckets
QUALIFY count(total) OVER (PARTITION BY request_id, ext_site_id, point_id) >= coalesce(min_count, 0)
