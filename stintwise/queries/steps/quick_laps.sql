-- uses: judged_feed
SELECT record_id, season, round_number, session_type, driver, team, lap_us / 1e6 AS lap_time_sec
FROM judged_feed
WHERE is_quick
