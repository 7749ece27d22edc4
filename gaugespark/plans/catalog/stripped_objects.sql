-- Objects with their stripped id as own_id, which is null if blank, and their lower-case name as mtype.
SELECT *, nullif(regexp_replace(ext_id, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '') AS own_id,
       lower(name) AS mtype
FROM objects
