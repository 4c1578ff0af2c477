-- uses: pit_stops
SELECT
    season, team, count(*) AS stops, round(median(loss_sec), 9) AS median_loss_sec, min(loss_sec) AS best_loss_sec,
    rank() OVER (PARTITION BY season ORDER BY median_loss_sec) AS loss_rank
FROM pit_stops
WHERE team IS NOT NULL
GROUP BY season, team
