-- uses: compound_pace
SELECT
    season, driver,
    max(pace) FILTER (compound = 'HARD') AS avg_norm_pace_hard,
    max(pace) FILTER (compound = 'MEDIUM') AS avg_norm_pace_medium,
    max(pace) FILTER (compound = 'SOFT') AS avg_norm_pace_soft,
    max(laps) FILTER (compound = 'HARD') AS hard_laps,
    max(laps) FILTER (compound = 'MEDIUM') AS medium_laps,
    max(laps) FILTER (compound = 'SOFT') AS soft_laps,
    first(compound ORDER BY round(pace, 13), compound DESC) AS best_dry_compound
FROM compound_pace AS c (season, driver, compound, pace, laps)
GROUP BY season, driver
