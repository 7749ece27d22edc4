-- uses: readings
WITH judged AS (
    SELECT point_id, ts, value, quantile_disc(value, 0.5) OVER five AS local_median,
           abs(billionths - quantile_disc(billionths, 0.5) OVER five) AS deviation
    FROM readings WHERE mtype IS DISTINCT FROM 'rainfall'
    WINDOW five AS (PARTITION BY point_id ORDER BY t ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
    QUALIFY count(*) OVER five = 5
)
SELECT point_id, ts, value, local_median FROM judged WINDOW point AS (PARTITION BY point_id)
QUALIFY deviation * count(*) OVER point > 20 * sum(deviation) OVER point
