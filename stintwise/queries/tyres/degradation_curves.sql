-- uses: race_stint_laps
SELECT
    season, compound, track_type, lap_in_stint,
    count(*) AS laps, avg(loss) AS avg_loss_sec, median(loss) AS median_loss_sec
FROM (
    SELECT *, lap_time_sec - min(lap_time_sec) FILTER (lap_in_stint = 1) OVER same_stint AS loss
    FROM race_stint_laps
    WINDOW same_stint AS (PARTITION BY season, race_name, driver, stint)
    QUALIFY count(*) OVER same_stint >= 3
)
WHERE loss IS NOT NULL AND compound IN ('SOFT', 'MEDIUM', 'HARD')
GROUP BY ALL
