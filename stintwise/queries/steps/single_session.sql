-- uses: typed_feed
SELECT
    record_id, season, round_number, session_type, driver, lap_number, team, stint, compound,
    lap_us / 1e6 AS lap_time_sec,
    sector1_us / 1e6 AS sector1_sec, sector2_us / 1e6 AS sector2_sec, sector3_us / 1e6 AS sector3_sec
FROM typed_feed
WHERE season = 2024 AND session_type = 'Race' AND round_number = (
    SELECT min(round_number)
    FROM event_schedule
    WHERE season = 2024 AND round_number > 0
        AND (event_name ILIKE '%velmora%' OR event_location ILIKE '%velmora%' OR country ILIKE '%velmora%')
)
