-- One finite value per point and time, with the point's mtype.
-- uses: exact_samples, point_mtypes
SELECT point_id, mtype, ts, epoch_us(ts) AS t, max(value) AS value, max(billionths) AS billionths
FROM exact_samples LEFT JOIN point_mtypes USING (point_id) WHERE isfinite(value) GROUP BY ALL
