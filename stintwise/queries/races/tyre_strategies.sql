-- uses: current_race_laps
WITH laps AS (
    SELECT * REPLACE (nullif(upper(compound), '') AS compound) FROM current_race_laps WHERE stint IS NOT NULL
),
stints AS (
    SELECT season, round_number, driver, stint, compound
    FROM laps
    GROUP BY season, round_number, driver, stint, compound
    QUALIFY row_number() OVER (
        PARTITION BY season, round_number, driver, stint ORDER BY count(compound) DESC, compound
    ) = 1
),
strategies AS (
    SELECT season, round_number, driver, string_agg(coalesce(compound, 'UNKNOWN'), '>' ORDER BY stint) AS strategy
    FROM stints GROUP BY ALL
),
finishes AS (
    SELECT season, round_number, driver, arg_max(race_position, lap_number) AS last_position
    FROM laps WHERE race_position IS NOT NULL GROUP BY ALL
)
SELECT
    season, round_number, strategy, count(*) AS drivers,
    avg(last_position) AS avg_last_position, min(last_position) AS best_last_position
FROM strategies LEFT JOIN finishes USING (season, round_number, driver)
GROUP BY ALL
