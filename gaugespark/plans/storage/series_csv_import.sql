WITH split AS (
    SELECT line_id, line_text,
           regexp_extract(line_text, '^' || array_to_string(repeat(['("(?:[^"]|"")*"|[^",]*)'], 4), ',') || '$',
                          ['a', 'b', 'c', 'd']) AS raw
    FROM upload_lines
), unquoted AS (
    SELECT *, [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f) FOR f IN [raw.a, raw.b, raw.c, raw.d]] AS field
    FROM split
), typed AS (
    SELECT *, field[1] AS ext_site_id, field[2] AS mtype,
           try_strptime(field[3], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS ts, try_cast(field[4] AS DOUBLE) AS value
    FROM unquoted
), judged AS (
    SELECT *, CASE WHEN line_text = 'ext_site_id,mtype,ts,value' THEN 'header'
                   WHEN coalesce(ext_site_id, '') = '' OR mtype = '' THEN 'bad_shape'
                   WHEN ts IS NULL OR field[3] NOT IN (strftime(ts, '%Y-%m-%d %H:%M:%S'), strftime(ts, '%Y-%m-%d'))
                       THEN 'bad_time'
                   WHEN field[4] = '' THEN 'ok'
                   WHEN regexp_full_match(field[4], '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(value)
                       THEN 'ok'
                   ELSE 'bad_value' END AS status
    FROM typed
)
SELECT line_id, status, if(status = 'ok', COLUMNS('^(ext_site_id|mtype|ts|value)$'), NULL) AS '\1' FROM judged
