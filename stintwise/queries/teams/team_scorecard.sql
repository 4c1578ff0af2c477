-- uses: complete_laps
WITH line_ups AS (
    SELECT
        season, team,
        first(driver ORDER BY round(pace, 13), driver) AS lead_driver,
        max(pace) - min(pace) AS driver_spread
    FROM (SELECT season, team, driver, favg(normalized_pace) AS pace FROM complete_laps GROUP BY ALL)
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT
        season, team,
        count(DISTINCT driver) AS drivers,
        count(*) AS total_laps,
        favg(normalized_pace) AS avg_normalized_pace,
        median(normalized_pace) AS median_normalized_pace,
        favg(normalized_pace) FILTER (session_type = 'Race')
            - favg(normalized_pace) FILTER (session_type = 'Qualifying') AS race_minus_quali_delta,
        rank() OVER (PARTITION BY season ORDER BY round(avg_normalized_pace, 13)) AS pace_rank
    FROM complete_laps
    GROUP BY season, team
)
JOIN line_ups USING (season, team)
