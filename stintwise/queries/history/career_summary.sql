-- uses: complete_laps, build_lap_facts
WITH laps AS (
    SELECT *, favg(normalized_pace) OVER (PARTITION BY driver, season) AS season_pace
    FROM (
        SELECT * FROM complete_laps WHERE season NOT IN (SELECT season FROM build_lap_facts)
        UNION ALL BY NAME
        SELECT * FROM build_lap_facts WHERE driver IS NOT NULL AND team IS NOT NULL AND normalized_pace IS NOT NULL
    )
)
SELECT
    driver, min(season) AS first_season, max(season) AS last_season,
    count(DISTINCT season) AS seasons,
    count(DISTINCT team) AS teams,
    count(DISTINCT (season, race_name)) FILTER (race_name IS NOT NULL) AS event_count,
    count(*) AS total_laps,
    favg(normalized_pace) AS avg_normalized_pace,
    first(season ORDER BY round(season_pace, 13), season) AS best_season
FROM laps
GROUP BY driver
