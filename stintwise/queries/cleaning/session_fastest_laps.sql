-- uses: timed_exports, valid_laps
SELECT
    season, race_name, session_type, count(*) OVER same_session AS clean_laps, lap_time_sec AS fastest_sec,
    driver, team, lap_number, compound, raw_fastest_sec
FROM valid_laps
JOIN (
    SELECT season, race_name, session_type, min(lap_time_sec) AS raw_fastest_sec FROM timed_exports GROUP BY ALL
) USING (season, race_name, session_type)
WHERE is_clean
WINDOW same_session AS (PARTITION BY season, race_name, session_type)
QUALIFY row_number() OVER (same_session ORDER BY lap_time_sec, row_id) = 1
