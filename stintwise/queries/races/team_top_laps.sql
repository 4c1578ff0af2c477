-- uses: current_laps
SELECT
    season, team,
    row_number() OVER (PARTITION BY season, team ORDER BY normalized_pace, record_id)::INTEGER AS place,
    record_id, round_number, session_type, driver, lap_number, lap_us / 1e6 AS lap_time_sec, normalized_pace
FROM (
    SELECT *, lap_us / min(lap_us) OVER (PARTITION BY season, round_number, session_type) AS normalized_pace
    FROM current_laps
    WHERE round_number > 0 AND session_type IN ('Race', 'Qualifying') AND is_accurate AND lap_us > 0
)
WHERE team IS NOT NULL
QUALIFY place <= 5
