-- uses: monthly_rain, located_gauges
WITH shared AS (
    SELECT a.point_id, own.month_start, own.rain,
           theirs.rain * sum(own.rain) OVER pair / nullif(sum(theirs.rain) OVER pair, 0) AS scaled
    FROM located_gauges a JOIN located_gauges b ON a.site_id <> b.site_id AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 625e6
    JOIN monthly_rain own ON own.point_id = a.point_id
    JOIN monthly_rain theirs ON theirs.point_id = b.point_id AND theirs.month_start = own.month_start
    WINDOW pair AS (PARTITION BY a.point_id, b.point_id)
    QUALIFY count(*) OVER pair >= 12 AND sum(own.rain) OVER pair > 0 AND sum(theirs.rain) OVER pair > 0
), curves AS (
    SELECT point_id, month_start, count(*) AS neighbour_count,
           sum(max(rain)) OVER so_far AS cum_rain, sum(avg(scaled)) OVER so_far AS cum_reference
    FROM shared GROUP BY point_id, month_start WINDOW so_far AS (PARTITION BY point_id ORDER BY month_start)
), departures AS (
    SELECT *, cum_rain - cum_reference * r / f AS departure
    FROM (SELECT *, arg_max(cum_rain, month_start) OVER gauge AS r, arg_max(cum_reference, month_start) OVER gauge AS f
          FROM curves WINDOW gauge AS (PARTITION BY point_id))
), breaks AS (
    SELECT *, month_start = min(month_start) FILTER (abs(departure) >= widest - 1e-6) OVER (PARTITION BY point_id) AS is_break
    FROM (SELECT *, max(abs(departure)) OVER (PARTITION BY point_id) AS widest FROM departures)
)
SELECT * EXCLUDE (r, f, widest),
       if(is_break, (r - cum_rain) / nullif(f - cum_reference, 0) / nullif(cum_rain / nullif(cum_reference, 0), 0), NULL)
           AS catch_ratio
FROM breaks
