-- uses: timed_exports
WITH folded AS (
    SELECT
        circuit,
        translate(trim(circuit, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
    FROM (SELECT circuit FROM timed_exports UNION SELECT circuit FROM track_types)
)
SELECT
    season, circuit, laps,
    t.track_type IS NOT NULL AS is_listed,
    coalesce(t.track_type, 'Mixed') AS track_type,
    CASE WHEN t.track_type IS NULL
        THEN (SELECT min(circuit) FROM track_types JOIN folded g USING (circuit) WHERE g.loose = f.loose)
        END AS near_match
FROM (SELECT season, circuit, count(*) AS laps FROM timed_exports GROUP BY ALL)
LEFT JOIN track_types t USING (circuit)
LEFT JOIN folded f USING (circuit)
