-- uses: resolved_series, exact_samples
SELECT ext_site_id, mtype, point_id, ts, billionths FROM resolved_series JOIN exact_samples USING (point_id)
