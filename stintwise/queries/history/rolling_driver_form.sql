-- uses: scheduled_laps
SELECT
    season, driver, round_number,
    count(*) AS laps,
    favg(normalized_pace) AS race_pace,
    sum(fsum(normalized_pace)) OVER recent / sum(count(*)) OVER recent AS form_pace,
    race_pace - lag(race_pace) OVER (PARTITION BY season, driver ORDER BY round_number) AS pace_change
FROM scheduled_laps
WHERE session_type = 'Race'
GROUP BY season, driver, round_number
WINDOW recent AS (PARTITION BY season, driver ORDER BY round_number ROWS 2 PRECEDING)
