-- uses: whole_record_days
SELECT point_id, date_trunc('month', date)::DATE AS month_start, sum(total) AS rain
FROM whole_record_days WHERE mtype = 'rainfall' GROUP BY ALL HAVING count(*) >= 25
