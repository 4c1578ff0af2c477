-- uses: valid_laps
SELECT row_id, season, race_name, session_type, driver, team, lap_time_sec FROM valid_laps
