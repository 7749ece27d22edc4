-- uses: resample_calendar, site_external_ids
WITH calendar AS MATERIALIZED (
    SELECT * FROM resample_calendar OFFSET 0
), records AS (
    SELECT ext_site_id, point_id, list({'date': ts::DATE, 'value': value}) AS weeks FROM calendar
    WHERE resample_code = 'W' AND mtype = 'water level' AND value IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 4
), pairs AS (
    SELECT *, flatten([[(b.value - a.value) / (b.date - a.date) * 365.25 FOR b IN weeks IF b.date > a.date]
                       FOR a IN weeks]) AS slopes
    FROM records JOIN site_external_ids USING (ext_site_id) WHERE kind = 'well'
)
SELECT ext_site_id, point_id, len(weeks) AS week_count, list_median(slopes) AS slope_per_year,
       list_sum([sign(slope) FOR slope IN slopes])::BIGINT AS trend_score
FROM pairs
