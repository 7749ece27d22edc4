-- uses: merged_samples
SELECT point_id, ts, billionths FROM merged_samples WHERE billionths IS DISTINCT FROM -9999000000000
