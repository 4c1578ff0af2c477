-- uses: timed_exports, valid_laps
SELECT
    x.season, session_type,
    count(*) AS input_rows,
    count(*) FILTER (x.is_accurate IS NOT TRUE) AS inaccurate_rows,
    count(*) FILTER (x.is_accurate AND x.lap_time_sec IS NULL) AS untimed_rows,
    count(*) FILTER (NOT is_clean) AS outlier_rows,
    count(*) FILTER (is_clean IS NOT TRUE) AS removed_rows,
    count(*) FILTER (is_clean) AS kept_rows,
    max(cutoff)::DOUBLE AS cutoff_sec
FROM timed_exports x LEFT JOIN valid_laps USING (session_type, row_id)
GROUP BY ALL
