-- uses: standard_terms
SELECT station_id, date, count(*) OVER peers AS normal_days, t_mean, t_mean - avg(t_mean) OVER peers AS t_anomaly,
       eto_fao AS eto, eto_fao - avg(eto_fao) OVER peers AS eto_anomaly
FROM standard_terms WINDOW peers AS (PARTITION BY station_id, month(date))
