-- uses: judged_feed
SELECT
    record_id, driver, team, lap_number, lap_time, sector1_time, sector2_time, sector3_time, compound, stint,
    race_position, track_status, is_accurate, season, event_name AS race_name, event_name AS circuit,
    event_location, country, session_type
FROM judged_feed JOIN event_schedule USING (season, round_number)
WHERE round_number > 0 AND is_quick AND NOT in_bad_session
