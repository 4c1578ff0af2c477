-- uses: complete_laps
SELECT *
FROM complete_laps
WHERE session_type = 'Race' AND race_name IS NOT NULL AND stint IS NOT NULL AND lap_in_stint IS NOT NULL
