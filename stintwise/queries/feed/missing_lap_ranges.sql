-- uses: current_laps
SELECT
    l.season, l.round_number, l.session_type, l.driver,
    coalesce(p.lap_number, 0) + 1 AS first_missing_lap,
    l.lap_number - 1 AS last_missing_lap,
    last_missing_lap - first_missing_lap + 1 AS missing_laps
FROM current_laps l
ASOF LEFT JOIN current_laps p
    ON l.season = p.season AND l.round_number = p.round_number AND l.session_type = p.session_type
    AND l.driver = p.driver AND l.lap_number > p.lap_number
WHERE missing_laps > 0
