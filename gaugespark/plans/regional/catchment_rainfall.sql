-- uses: simple_ring_edges, rainfall_grid
WITH rings AS (
    SELECT site_id, abs(sum(x1::HUGEINT * y2 - x2::HUGEINT * y1)) / 2 AS area,
           range(min(x1) // 5000 - 1, max(x1) // 5000 + 2) AS easts, range(min(y1) // 5000 - 1, max(y1) // 5000 + 2) AS norths
    FROM simple_ring_edges GROUP BY site_id
), squares AS (
    SELECT site_id, area, easting, 5000 * unnest(norths) AS northing FROM (SELECT *, 5000 * unnest(easts) AS easting FROM rings)
), pieces AS (
    SELECT s.*, least(greatest(x1, easting - 2500), easting + 2500) AS xa, least(greatest(x2, easting - 2500), easting + 2500) AS xb,
           y1 - northing + 2500 + (xa - x1) * dy / dx AS a, y1 - northing + 2500 + (xb - x1) * dy / dx AS b,
           least(greatest(a, 0), 5000) AS ca, least(greatest(b, 0), 5000) AS cb
    FROM squares s JOIN simple_ring_edges USING (site_id) WHERE dx <> 0
), weights AS (
    SELECT site_id, area, easting, northing,
           abs(fsum((xb - xa) * if(a = b, ca, ((cb - ca) * (cb + ca) / 2 + 5000 * (greatest(b, 5000) - greatest(a, 5000))) / (b - a))))
               AS weight
    FROM pieces GROUP BY ALL HAVING round(weight, 5) >= 1
)
SELECT site_id, date, area / 1e6 AS area_km2, sum(weight) / area AS covered_share,
       sum(weight * rainfall) / sum(weight) AS rainfall
FROM weights JOIN rainfall_grid USING (easting, northing) GROUP BY site_id, date, area
