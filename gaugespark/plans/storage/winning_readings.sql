-- uses: matched_lines
SELECT point_id, ts, value FROM matched_lines WHERE points = 1
QUALIFY line_id = max(line_id) OVER (PARTITION BY point_id, ts)
