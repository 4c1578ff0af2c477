-- uses: valid_laps
SELECT
    season, session_type, race_name,
    count(*) AS valid_laps,
    max(cutoff)::DOUBLE AS season_cutoff_sec,
    max(race_cutoff)::DOUBLE AS race_cutoff_sec,
    count(*) FILTER (NOT is_clean) AS removed_by_season_cutoff,
    count(*) FILTER (lap_time_sec::DECIMAL(18, 6) >= race_cutoff) AS removed_by_race_cutoff
FROM valid_laps
JOIN (
    SELECT season, session_type, race_name, quantile_cont(lap_time_sec, 0.99)::DECIMAL(18, 8) AS race_cutoff
    FROM valid_laps GROUP BY ALL
) USING (season, session_type, race_name)
GROUP BY ALL
