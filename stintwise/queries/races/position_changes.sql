-- uses: current_race_laps
WITH laps AS (
    SELECT
        *,
        lag(race_position) OVER (PARTITION BY season, round_number, driver ORDER BY lap_number)
            - race_position AS gain,
        lap_number - row_number() OVER (
            PARTITION BY season, round_number, driver, race_position ORDER BY lap_number
        ) AS island
    FROM current_race_laps
    WHERE race_position IS NOT NULL
)
SELECT
    season, round_number, driver,
    arg_min(race_position, lap_number) AS first_position,
    arg_max(race_position, lap_number) AS last_position,
    sum(greatest(gain, 0))::BIGINT AS places_gained,
    sum(greatest(-gain, 0))::BIGINT AS places_lost,
    count(*) FILTER (race_position = 1) AS laps_led,
    coalesce(max(held) FILTER (race_position = 1), 0) AS longest_lead
FROM (SELECT *, count(*) OVER (PARTITION BY season, round_number, driver, race_position, island) AS held FROM laps)
GROUP BY ALL
