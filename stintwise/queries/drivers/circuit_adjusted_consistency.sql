-- uses: complete_laps
WITH drivers AS (
    SELECT
        season, driver,
        count(DISTINCT race_name) AS races,
        count(*) AS laps,
        stddev_samp(lap_time_sec) AS raw_std_sec,
        sqrt(sum((lap_time_sec - race_mean) ** 2) / nullif(laps - races, 0)) AS within_race_std_sec
    FROM (
        SELECT *, avg(lap_time_sec) OVER (PARTITION BY season, driver, race_name) AS race_mean
        FROM complete_laps WHERE session_type = 'Race' AND race_name IS NOT NULL
    )
    GROUP BY season, driver
)
SELECT
    *,
    CASE WHEN within_race_std_sec IS NOT NULL
        THEN rank() OVER (PARTITION BY season ORDER BY round(within_race_std_sec, 12) NULLS LAST)
        END AS within_race_rank
FROM drivers
