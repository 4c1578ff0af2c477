-- uses: judged_feed, single_session
SELECT
    record_id, round_number, driver, team, lap_number, stint,
    CASE WHEN driver IS NOT NULL AND stint IS NOT NULL
        THEN row_number() OVER (PARTITION BY driver, stint ORDER BY lap_number NULLS LAST, record_id)::INTEGER
        END AS lap_in_stint,
    compound, lap_us / 1e6 AS lap_time_sec,
    sector1_us / 1e6 AS sector1_time_sec, sector2_us / 1e6 AS sector2_time_sec, sector3_us / 1e6 AS sector3_time_sec,
    race_position, track_status, is_accurate
FROM judged_feed
WHERE is_quick AND record_id IN (SELECT record_id FROM single_session)
