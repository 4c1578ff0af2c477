-- uses: driver_pace_ranking
SELECT
    n.season, n.driver, n.team, n.avg_normalized_pace, n.pace_rank,
    p.team AS previous_team,
    n.avg_normalized_pace - p.avg_normalized_pace AS pace_change,
    n.pace_rank - p.pace_rank AS rank_change,
    CASE WHEN p.team IS NULL THEN 'new' WHEN p.team = n.team THEN 'stayed' ELSE 'moved' END AS movement
FROM driver_pace_ranking n
LEFT JOIN driver_pace_ranking p ON p.driver = n.driver AND p.season = n.season - 1
