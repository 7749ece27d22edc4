-- uses: eto_interpolated, station_days
SELECT station_id, date_trunc('month', date)::DATE AS month_start, count(*) AS day_count,
       count(*) FILTER (interpolated) AS interpolated_days, sum(eto) AS eto_total, count(v15) AS gauged_days,
       sum(v15) AS rain_total, if(count(v15) = count(*), sum(v15) - sum(eto), NULL) AS balance
FROM eto_interpolated LEFT JOIN station_days USING (station_id, date) GROUP BY ALL
