-- The edges of the outlines that are simple rings, found by comparing all pairs of edges.
WITH corners AS (
    SELECT site_id, unnest(outline).easting AS x1, unnest(outline).northing AS y1, generate_subscripts(outline, 1) AS k
    FROM catchment_outlines
), sides AS (
    SELECT *, coalesce(lead(x1) OVER ring, first(x1) OVER ring) AS x2, coalesce(lead(y1) OVER ring, first(y1) OVER ring) AS y2
    FROM corners WINDOW ring AS (PARTITION BY site_id ORDER BY k)
    QUALIFY bool_and(x1 IS NOT NULL AND y1 IS NOT NULL) OVER (PARTITION BY site_id)
), edges AS (
    SELECT *, x2 - x1 AS dx, y2 - y1 AS dy, row_number() OVER (PARTITION BY site_id ORDER BY k) AS i,
           count(*) OVER (PARTITION BY site_id) AS n
    FROM sides WHERE x1 <> x2 OR y1 <> y2
), tangled AS (
    SELECT DISTINCT site_id FROM edges a JOIN edges b USING (site_id)
    WHERE a.i < b.i
      AND greatest(a.x1, a.x2) >= least(b.x1, b.x2) AND greatest(b.x1, b.x2) >= least(a.x1, a.x2)
      AND greatest(a.y1, a.y2) >= least(b.y1, b.y2) AND greatest(b.y1, b.y2) >= least(a.y1, a.y2)
      AND if(b.i - a.i IN (1, a.n - 1), a.dx * b.dy = a.dy * b.dx AND a.dx * b.dx + a.dy * b.dy < 0,
             sign(a.dx * (b.y1 - a.y1) - a.dy * (b.x1 - a.x1)) * sign(a.dx * (b.y2 - a.y1) - a.dy * (b.x2 - a.x1)) <= 0
         AND sign(b.dx * (a.y1 - b.y1) - b.dy * (a.x1 - b.x1)) * sign(b.dx * (a.y2 - b.y1) - b.dy * (a.x2 - b.x1)) <= 0)
)
SELECT site_id, x1, y1, x2, y2, dx, dy FROM edges ANTI JOIN tangled USING (site_id)
