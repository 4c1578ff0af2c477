-- uses: current_laps
SELECT
    season, round_number, session_type, driver, lap_number, record_id, team, lap_us / 1e6 AS lap_time_sec,
    sector1_us / 1e6 AS sector1_sec, sector2_us / 1e6 AS sector2_sec, sector3_us / 1e6 AS sector3_sec,
    compound, stint, race_position, track_status, is_accurate, lap_start_ts, sent_ts
FROM current_laps
