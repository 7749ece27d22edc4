-- uses: monthly_rain, rain_gauge_double_mass
WITH breaks AS (
    SELECT point_id, b.month_start AS break_month, b.catch_ratio
    FROM rain_gauge_double_mass b JOIN rain_gauge_double_mass m USING (point_id)
    WHERE b.is_break AND b.catch_ratio > 1e-6 GROUP BY ALL
    HAVING count(*) FILTER (m.month_start <= b.month_start) >= 12 AND count(*) FILTER (m.month_start > b.month_start) >= 12
)
SELECT point_id, month_start, rain, break_month, if(month_start <= break_month, catch_ratio, 1) AS factor,
       rain * factor AS adjusted_rain
FROM monthly_rain LEFT JOIN breaks USING (point_id)
