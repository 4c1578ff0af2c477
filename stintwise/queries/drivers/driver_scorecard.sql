-- uses: driver_pace_ranking, pace_consistency_quadrants, race_vs_qualifying, tyre_degradation
-- uses: compound_profile, track_type_profile, driver_effect_by_track
WITH exact AS (
    SELECT * EXCLUDE (pace_threshold, consistency_threshold), delta_to_team_avg AS team_mate_delta
    FROM driver_pace_ranking
    LEFT JOIN (SELECT * EXCLUDE (avg_normalized_pace) FROM pace_consistency_quadrants) USING (season, driver)
    LEFT JOIN race_vs_qualifying USING (season, driver)
    LEFT JOIN tyre_degradation USING (season, driver)
    LEFT JOIN compound_profile USING (season, driver)
    LEFT JOIN track_type_profile USING (season, driver)
    LEFT JOIN driver_effect_by_track USING (season, driver)
)
-- The empty first branch fixes the order of the columns.
SELECT * FROM exact WHERE false
UNION ALL BY NAME
SELECT
    COLUMNS(lambda c: NOT regexp_matches(c, 'avg|std|delta|slope')),
    round_even(round(COLUMNS('avg|std|delta|slope'), 12) * 1e6, 0) / 1e6 + 0.0
FROM exact
