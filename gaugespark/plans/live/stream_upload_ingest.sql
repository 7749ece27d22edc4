-- uses: matched_lines
SELECT file_name, count(*) AS line_count, count(*) FILTER (status = 'header') AS headers,
       count(*) FILTER (status NOT IN ('header', 'ok')) AS bad_lines,
       count(*) FILTER (status = 'ok' AND points = 0) AS unmatched, count(*) FILTER (points > 1) AS ambiguous,
       count(*) FILTER (points = 1) AS stored,
       count(*) FILTER (points = 1 AND received_ts > ts + INTERVAL 24 HOUR) AS late_lines
FROM upload_lines JOIN matched_lines USING (line_id) GROUP BY file_name
