-- uses: series_catalog
WITH calendar AS (
    SELECT ext_site_id, mtype, point_id,
           unnest(generate_series(from_ts::DATE, to_ts::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM series_catalog
), covered AS (
    SELECT DISTINCT point_id, ts::DATE AS date, true AS has_data FROM samples WHERE isfinite(value)
)
SELECT ext_site_id, mtype, point_id, date_trunc('month', date)::DATE AS month_start, count(*) AS days_expected,
       count(has_data) AS days_with_data, count(has_data) / count(*) AS completeness
FROM calendar LEFT JOIN covered USING (point_id, date) GROUP BY ALL
