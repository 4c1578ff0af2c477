-- uses: timed_exports, build_lap_facts
WITH newest AS (
    SELECT e.season, e.event_name AS race_name
    FROM event_schedule e SEMI JOIN timed_exports x ON x.season = e.season AND x.race_name = e.event_name
    QUALIFY round_number = max(round_number) OVER (PARTITION BY e.season)
),
earlier AS (
    SELECT * FROM timed_exports ANTI JOIN newest USING (season, race_name) WHERE is_accurate
),
old_facts AS (
    SELECT
        session_type, row_id, season, race_name, driver,
        CASE WHEN session_type = 'Race' AND race_name IS NOT NULL AND driver IS NOT NULL AND stint IS NOT NULL
            THEN row_number() OVER (
                PARTITION BY season, race_name, session_type, driver, stint ORDER BY lap_number NULLS LAST, row_id
            )::INTEGER END AS lap_in_stint,
        CASE WHEN race_name IS NOT NULL
            THEN lap_time_sec / nullif(min(lap_time_sec) OVER (PARTITION BY season, race_name, session_type), 0)
            END AS normalized_pace
    FROM earlier
    JOIN (
        SELECT season, session_type, quantile_cont(lap_time_sec, 0.99)::DECIMAL(18, 8) AS cutoff
        FROM earlier GROUP BY ALL
    ) USING (season, session_type)
    WHERE lap_time_sec::DECIMAL(18, 6) < cutoff
)
SELECT
    session_type, row_id,
    CASE WHEN o.season IS NULL THEN 'insert' WHEN n.season IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    coalesce(n.season, o.season) AS season,
    coalesce(n.race_name, o.race_name) AS race_name,
    coalesce(n.driver, o.driver) AS driver,
    o.lap_in_stint AS old_lap_in_stint, n.lap_in_stint AS new_lap_in_stint,
    o.normalized_pace AS old_normalized_pace, n.normalized_pace AS new_normalized_pace
FROM old_facts o FULL JOIN build_lap_facts n USING (session_type, row_id)
WHERE o.season IS NULL OR n.season IS NULL
    OR o.lap_in_stint IS DISTINCT FROM n.lap_in_stint OR o.normalized_pace IS DISTINCT FROM n.normalized_pace
