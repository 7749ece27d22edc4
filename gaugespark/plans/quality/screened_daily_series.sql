-- uses: exact_samples, resolved_series
WITH usable AS (
    SELECT point_id, ts, max(value) AS reading, max(billionths) AS billionths FROM exact_samples
    WHERE isfinite(value) AND value <> -9999 GROUP BY ALL
), fives AS (
    SELECT *, row_number() OVER five AS place, count(*) OVER (PARTITION BY point_id) AS places,
           list_sort(list(reading) OVER five) AS near
    FROM usable WINDOW five AS (PARTITION BY point_id ORDER BY ts ROWS 4 PRECEDING)
), medians AS (
    SELECT point_id, place AS last_place, near, (len(near) + 1) // 2 AS middle, near[middle] AS centre
    FROM fives WHERE place >= 3
), scatters AS (
    SELECT *, list_sort([abs(other - centre) FOR other IN near])[middle] AS scatter FROM medians
), limits AS (
    SELECT point_id, last_place, centre,
           12 * greatest(avg(scatter) OVER (PARTITION BY point_id), scatter / 3, 0.001 * (1 + abs(centre))) AS reach
    FROM scatters
), buckets AS (
    SELECT ext_site_id, mtype, point_id, ts::DATE::TIMESTAMP AS ts,
           sum(billionths) AS total, if(mtype = 'rainfall', 1, count(*)) AS n
    FROM (SELECT *, least(greatest(place + 2, 5), places) AS last_place FROM fives)
    LEFT JOIN limits USING (point_id, last_place) JOIN resolved_series USING (point_id)
    WHERE (abs(reading - centre) > reach) IS NOT TRUE OR mtype = 'rainfall' GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (total, n), sign(total) * ((abs(total) + n * 500000) // (n * 1000000)) / 1000 AS value FROM buckets
