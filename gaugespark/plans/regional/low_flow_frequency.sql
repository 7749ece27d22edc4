-- uses: whole_record_days
WITH spells AS (
    SELECT point_id, water_year, if(count(*) OVER spell = 7, list_avg(list(mean) OVER spell), NULL) AS low
    FROM (SELECT *, year(date) - (month(date) < 7)::INT AS water_year FROM whole_record_days WHERE mtype = 'flow')
    WINDOW spell AS (PARTITION BY point_id, water_year ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
), lows AS (
    SELECT point_id, min(low) AS x, ln(nullif(x, 0)) AS y
    FROM spells GROUP BY point_id, water_year HAVING count(*) >= 300 AND x IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY y NULLS LAST) AS i, count(y) OVER (PARTITION BY point_id) AS m
    FROM lows
), gauges AS (
    SELECT point_id, m, count(*) AS n, n - m AS z, avg(x) AS mean_low, min(x) AS lowest_low, avg(y) AS centre,
           sum((2 * i - m - 1) * y) / nullif(m * (m - 1) * ln(2), 0) AS a
    FROM ranked GROUP BY point_id, m
)
SELECT point_id, return_years, n AS year_count, z AS zero_years, mean_low, lowest_low,
       CASE WHEN n < 10 THEN NULL WHEN z * return_years >= n THEN 0
            ELSE exp(centre + a * (0.5772156649 + ln(-ln(1 - (n / return_years - z) / m)))) END AS low_flow
FROM gauges, (SELECT unnest([2, 5, 10, 20, 50, 100]) AS return_years)
