-- uses: site_day_table
SELECT r.ext_site_id, (f.date - r.date)::INTEGER AS lag_days, count(*) AS pair_count,
       if(count(*) >= 10 AND count(DISTINCT r.rainfall) > 1 AND count(DISTINCT f.flow) > 1,
          corr(r.rainfall, f.flow), NULL) AS correlation
FROM site_day_table r JOIN site_day_table f ON f.ext_site_id = r.ext_site_id AND f.date BETWEEN r.date AND r.date + 5
WHERE r.rainfall IS NOT NULL AND f.flow IS NOT NULL GROUP BY ALL
