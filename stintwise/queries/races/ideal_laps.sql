-- uses: complete_laps
SELECT
    season, race_name, session_type, driver, best_lap_sec,
    s1 + s2 + s3 AS ideal_lap_sec,
    best_lap_sec - ideal_lap_sec AS unused_sec,
    s1 - min(s1) OVER same_session AS sector1_gap_sec,
    s2 - min(s2) OVER same_session AS sector2_gap_sec,
    s3 - min(s3) OVER same_session AS sector3_gap_sec
FROM (
    SELECT
        season, race_name, session_type, driver,
        min(lap_time_sec) AS best_lap_sec,
        min(sector1_sec) FILTER (sector1_sec > 0 AND NOT isnan(sector1_sec)) AS s1,
        min(sector2_sec) FILTER (sector2_sec > 0 AND NOT isnan(sector2_sec)) AS s2,
        min(sector3_sec) FILTER (sector3_sec > 0 AND NOT isnan(sector3_sec)) AS s3
    FROM complete_laps WHERE race_name IS NOT NULL GROUP BY ALL
)
WINDOW same_session AS (PARTITION BY season, race_name, session_type)
