-- uses: valid_laps
SELECT
    row_id, season, race_name, circuit, session_type, driver, team, lap_number,
    CASE WHEN session_type = 'Race' AND race_name IS NOT NULL AND driver IS NOT NULL AND stint IS NOT NULL
        THEN row_number() OVER (
            PARTITION BY season, race_name, session_type, driver, stint ORDER BY lap_number NULLS LAST, row_id
        )::INTEGER END AS lap_in_stint,
    compound, stint, lap_time_sec,
    CASE WHEN race_name IS NOT NULL
        THEN lap_time_sec / nullif(min(lap_time_sec) OVER (PARTITION BY season, race_name, session_type), 0)
        END AS normalized_pace,
    sector1_sec, sector2_sec, sector3_sec, race_position, track_status,
    coalesce(track_type, 'Mixed') AS track_type
FROM valid_laps LEFT JOIN track_types USING (circuit)
WHERE is_clean
