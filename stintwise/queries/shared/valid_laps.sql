-- uses: timed_exports
-- The accurate, timed laps with their export's cutoff. It is a decimal, so comparisons with it are exact.
SELECT *, lap_time_sec::DECIMAL(18, 6) < cutoff AS is_clean
FROM timed_exports
JOIN (
    SELECT season, session_type, quantile_cont(lap_time_sec, 0.99)::DECIMAL(18, 8) AS cutoff
    FROM timed_exports WHERE is_accurate GROUP BY ALL
) USING (season, session_type)
WHERE is_accurate AND lap_time_sec IS NOT NULL
