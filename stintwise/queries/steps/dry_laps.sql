-- uses: complete_laps
SELECT * FROM complete_laps WHERE compound IN ('SOFT', 'MEDIUM', 'HARD')
