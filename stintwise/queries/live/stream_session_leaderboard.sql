-- uses: current_laps
SELECT
    season, round_number, session_type, driver,
    count(*) AS laps,
    min(lap_us) / 1e6 AS best_lap_sec,
    first(lap_number ORDER BY lap_us, lap_number) AS best_lap_number,
    rank() OVER (same_session ORDER BY min(lap_us)) AS place,
    (min(lap_us) - min(min(lap_us)) OVER same_session) / 1e6 AS gap_sec,
    min(lap_us) * 100 < min(min(lap_us)) OVER same_session * 107 AS within_107
FROM current_laps
WHERE is_accurate AND lap_us > 0
GROUP BY season, round_number, session_type, driver
WINDOW same_session AS (PARTITION BY season, round_number, session_type)
