-- uses: facts_without_nan
SELECT * REPLACE (upper(compound) AS compound)
FROM facts_without_nan
WHERE driver IS NOT NULL AND team IS NOT NULL AND session_type IS NOT NULL AND track_type IS NOT NULL
    AND lap_time_sec IS NOT NULL AND normalized_pace IS NOT NULL
