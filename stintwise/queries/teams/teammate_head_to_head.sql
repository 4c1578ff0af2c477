-- uses: complete_laps
WITH marks AS (
    SELECT season, race_name, session_type, team, driver, min(lap_time_sec) AS mark FROM complete_laps GROUP BY ALL
),
contests AS (
    SELECT
        season, race_name, session_type, team, me.driver,
        count(*) FILTER (mate.mark > me.mark) AS wins,
        count(*) FILTER (mate.mark < me.mark) AS losses,
        count(*) FILTER (mate.mark = me.mark) AS draws,
        max(me.mark - mate.mark) AS gap
    FROM marks me JOIN marks mate USING (season, race_name, session_type, team)
    WHERE mate.driver <> me.driver
    GROUP BY ALL
)
SELECT
    season, driver, session_type, count(*) AS contests,
    sum(wins)::BIGINT AS wins, sum(losses)::BIGINT AS losses, sum(draws)::BIGINT AS draws,
    avg(gap) AS avg_gap_to_best_teammate_sec
FROM contests
GROUP BY ALL
