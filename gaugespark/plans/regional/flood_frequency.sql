-- uses: whole_record_days
WITH peaks AS (
    SELECT point_id, max(mean) AS x FROM whole_record_days WHERE mtype = 'flow'
    GROUP BY point_id, year(date) - (month(date) < 7)::INT HAVING count(*) >= 300
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY x) AS i, count(*) OVER (PARTITION BY point_id) AS n
    FROM peaks
)
SELECT point_id, return_years, n AS year_count, avg(x) AS mean_peak, max(x) AS highest_peak,
       if(n < 10, NULL, avg(x) - sum((2 * i - n - 1) * x) / (n * (n - 1) * ln(2))
                                 * (0.5772156649 + ln(-ln(1 - 1 / return_years)))) AS flood_flow
FROM ranked, (SELECT unnest([2, 5, 10, 20, 50, 100]) AS return_years) GROUP BY point_id, return_years, n
