-- uses: eto_interpolated, station_days
WITH RECURSIVE days AS MATERIALIZED (
    SELECT station_id, date, greatest(coalesce(v15, 0), 0) AS rain, greatest(eto, 0) AS demand
    FROM eto_interpolated LEFT JOIN station_days USING (station_id, date)
), carried AS (
    SELECT station_id, min(date) - 1 AS date, NULL::DOUBLE AS rain, 150::DOUBLE AS w FROM days GROUP BY station_id
    UNION ALL
    SELECT d.station_id, d.date, d.rain, least(greatest(c.w, 0), 150) + d.rain - d.demand
    FROM carried c JOIN days d ON d.station_id = c.station_id AND d.date = c.date + 1
)
SELECT station_id, date, rain, least(greatest(w, 0), 150) AS storage, greatest(w - 150, 0) AS drainage,
       greatest(-w, 0) AS shortfall
FROM carried WHERE rain IS NOT NULL
