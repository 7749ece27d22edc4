SELECT station_id,
       CASE dataset_code WHEN 18 THEN 'T_max' WHEN 20 THEN 'T_min' WHEN 28 THEN 'e_a' WHEN 34 THEN 'R_s'
            ELSE dataset_code::VARCHAR END AS parameter,
       date, value
FROM daily_values WHERE date BETWEEN '2000-01-01' AND '2015-12-31'
