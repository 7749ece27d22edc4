-- uses: winning_readings, exact_samples
SELECT point_id, ts, billionths, 'kept' AS origin FROM exact_samples ANTI JOIN winning_readings USING (point_id, ts)
UNION ALL
SELECT point_id, ts, (value::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT,
       if(EXISTS (FROM samples s WHERE s.point_id = w.point_id AND s.ts = w.ts), 'updated', 'inserted')
FROM winning_readings w
