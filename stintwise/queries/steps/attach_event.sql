-- uses: judged_feed
SELECT
    record_id, season, round_number, session_type,
    event_name AS race_name, event_name AS circuit, event_location, country
FROM judged_feed JOIN event_schedule USING (season, round_number)
WHERE round_number > 0 AND session_type IN ('Race', 'Qualifying') AND NOT in_bad_session
