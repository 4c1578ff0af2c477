WITH entries AS (
    SELECT driver, season, round_number, team
    FROM landed_laps
    WHERE session_type = 'Race' AND round_number > 0 AND driver IS NOT NULL AND team IS NOT NULL
    GROUP BY driver, season, round_number, team
    QUALIFY row_number() OVER (
        PARTITION BY driver, season, round_number ORDER BY count(DISTINCT record_id) DESC, team
    ) = 1
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY driver ORDER BY season, round_number) AS entry,
        entry - row_number() OVER (PARTITION BY driver, team ORDER BY season, round_number) AS island
    FROM entries
)
SELECT
    driver,
    row_number() OVER (PARTITION BY driver ORDER BY min(entry))::INTEGER AS spell_no,
    team,
    min(season) AS first_season, arg_min(round_number, entry) AS first_round,
    max(season) AS last_season, arg_max(round_number, entry) AS last_round,
    count(*) AS rounds,
    max(entry) = max(max(entry)) OVER (PARTITION BY driver) AS is_current
FROM islands
GROUP BY driver, team, island
