-- uses: complete_laps
SELECT season, driver, compound, favg(normalized_pace) AS avg_compound_normalized_pace, count(*) AS compound_laps
FROM complete_laps
WHERE compound IN ('SOFT', 'MEDIUM', 'HARD')
GROUP BY ALL
