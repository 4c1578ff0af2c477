-- uses: complete_laps
-- Ranks compare rounded means here and elsewhere, so that summation noise can't split a true tie.
WITH main_teams AS (
    SELECT season, driver, team
    FROM complete_laps
    GROUP BY season, driver, team
    QUALIFY row_number() OVER (PARTITION BY season, driver ORDER BY count(*) DESC, team) = 1
)
SELECT
    season, driver, team, avg_normalized_pace, total_laps,
    rank() OVER (PARTITION BY season ORDER BY round(avg_normalized_pace, 13)) AS pace_rank,
    avg(avg_normalized_pace) OVER (PARTITION BY season, team) AS team_avg_normalized_pace,
    avg_normalized_pace - team_avg_normalized_pace AS delta_to_team_avg
FROM (
    SELECT season, driver, favg(normalized_pace) AS avg_normalized_pace, count(*) AS total_laps
    FROM complete_laps GROUP BY ALL
)
JOIN main_teams USING (season, driver)
