-- uses: facts_without_nan
WITH facts AS (
    SELECT * EXCLUDE (row_id) FROM facts_without_nan
),
misnumbered AS (
    SELECT season
    FROM facts
    WHERE session_type = 'Race' AND race_name IS NOT NULL AND driver IS NOT NULL AND stint IS NOT NULL
    GROUP BY season, race_name, driver, stint
    HAVING list_sort(list(lap_in_stint::BIGINT)) IS DISTINCT FROM generate_series(1, count(*))
)
SELECT
    f.season,
    count(*) AS fact_rows,
    count(*) FILTER (
        driver IS NULL OR team IS NULL OR session_type IS NULL OR f.track_type IS NULL
        OR lap_time_sec IS NULL OR normalized_pace IS NULL
    ) AS incomplete_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM facts) d WHERE d.season = f.season) AS repeated_rows,
    count(*) FILTER (
        race_name IS NOT NULL AND session_type IS NOT NULL AND fastest > 0
        AND abs(normalized_pace - lap_time_sec / fastest) > 1e-6
    ) AS pace_mismatches,
    (SELECT count(*) FROM misnumbered m WHERE m.season = f.season) AS misnumbered_stints,
    count(*) FILTER (f.track_type <> coalesce(t.track_type, 'Mixed')) AS track_type_mismatches
FROM (SELECT *, min(lap_time_sec) OVER (PARTITION BY season, race_name, session_type) AS fastest FROM facts) f
LEFT JOIN track_types t USING (circuit)
GROUP BY f.season
