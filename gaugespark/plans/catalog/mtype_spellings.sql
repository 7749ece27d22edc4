WITH named AS (
    SELECT *, trim(regexp_replace(lower(name), '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ') AS clean_name
    FROM objects WHERE name IS NOT NULL
), spellings AS (
    SELECT clean_name, name, count(*) AS n FROM named GROUP BY ALL
), kinds AS (
    SELECT clean_name, variant_id, v.name, count(*) AS n
    FROM named JOIN object_variants v USING (variant_id) GROUP BY ALL
)
SELECT clean_name, sum(n)::BIGINT AS object_count, list(name ORDER BY name) AS spellings,
       first(name ORDER BY n DESC, name) AS usual_spelling,
       (SELECT first(k.name ORDER BY k.n DESC, variant_id)
        FROM kinds k WHERE k.clean_name = s.clean_name) AS usual_variant
FROM spellings s GROUP BY clean_name
