-- uses: judged_feed
WITH staged AS (
    SELECT
        f.*,
        e.event_name IS NOT NULL AS scheduled,
        scheduled AND NOT in_bad_session AS loaded,
        loaded AND is_quick AS quick,
        quick AND is_accurate AS accurate
    FROM judged_feed f
    LEFT JOIN (SELECT * FROM event_schedule WHERE round_number > 0) e USING (season, round_number)
    WHERE session_type IN ('Race', 'Qualifying')
),
cutoffs AS (
    SELECT season, session_type, round(quantile_cont(lap_us, 0.99), 2) AS cutoff
    FROM staged WHERE accurate GROUP BY ALL
)
SELECT
    season, session_type,
    count(*) AS landed_rows,
    count(*) FILTER (scheduled) AS scheduled_rows,
    count(*) FILTER (loaded) AS loaded_rows,
    count(*) FILTER (quick) AS quick_rows,
    count(*) FILTER (accurate) AS accurate_rows,
    count(*) FILTER (accurate AND lap_us < cutoff) AS clean_rows,
    count(*) FILTER (accurate AND lap_us < cutoff AND driver <> '' AND team <> '') AS complete_rows
FROM staged LEFT JOIN cutoffs USING (season, session_type)
GROUP BY ALL
