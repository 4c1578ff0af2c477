-- uses: current_race_laps
SELECT
    season, round_number, driver, b.lap_number, b.team,
    (a.lap_us + b.lap_us - 2 * usual_us) / 1e6 AS loss_sec
FROM current_race_laps a
JOIN current_race_laps b USING (season, round_number, driver)
JOIN (
    SELECT season, round_number, driver, median(lap_us) AS usual_us
    FROM current_race_laps WHERE is_accurate GROUP BY ALL
) USING (season, round_number, driver)
WHERE b.lap_number = a.lap_number + 1 AND b.stint > a.stint AND loss_sec IS NOT NULL
