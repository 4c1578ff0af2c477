-- uses: complete_laps
WITH drivers AS (
    SELECT
        season, driver,
        favg(normalized_pace) AS pace,
        stddev_samp(lap_time_sec) AS spread,
        avg(pace) OVER (PARTITION BY season) AS pace_threshold,
        avg(spread) OVER (PARTITION BY season) AS consistency_threshold
    FROM complete_laps
    GROUP BY season, driver
)
SELECT
    season, driver, pace AS avg_normalized_pace, spread AS consistency_std_sec,
    CASE WHEN spread IS NOT NULL
        THEN rank() OVER (PARTITION BY season ORDER BY round(spread, 12) NULLS LAST) END AS consistency_rank,
    if(pace <= pace_threshold, 'Fast-', 'Slow-')
        || if(spread <= consistency_threshold, 'Consistent', 'Inconsistent') AS pace_consistency_quadrant,
    pace_threshold, consistency_threshold
FROM drivers
