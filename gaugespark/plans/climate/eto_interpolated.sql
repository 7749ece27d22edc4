-- uses: eto_penman_monteith
WITH known AS (
    SELECT * FROM eto_penman_monteith WHERE eto IS NOT NULL
), calendar AS (
    SELECT station_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM known GROUP BY station_id
)
SELECT c.station_id, c.date,
       if(a.date = b.date, a.eto, a.eto + (b.eto - a.eto) * (c.date - a.date) / (b.date - a.date)) AS eto,
       a.date <> b.date AS interpolated
FROM calendar c
ASOF JOIN known a ON a.station_id = c.station_id AND c.date >= a.date
ASOF JOIN known b ON b.station_id = c.station_id AND c.date <= b.date
