-- Sites without Unicode white space around their id.
SELECT * REPLACE (regexp_replace(ext_id, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS ext_id) FROM sites
