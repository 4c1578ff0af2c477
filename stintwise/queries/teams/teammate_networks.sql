-- uses: complete_laps
WITH RECURSIVE seats AS (
    SELECT DISTINCT season, team, driver FROM complete_laps
),
links AS (
    SELECT DISTINCT a.driver, b.driver AS mate FROM seats a JOIN seats b USING (season, team)
),
reached (origin, driver) AS (
    SELECT driver, driver FROM links GROUP BY driver HAVING driver = min(mate)
    UNION
    SELECT origin, mate FROM reached JOIN links USING (driver)
),
members AS (
    SELECT driver, min(origin) AS network FROM reached GROUP BY driver
)
SELECT driver, network, network_drivers, network_cars
FROM members
JOIN (
    SELECT network, count(DISTINCT driver) AS network_drivers, count(DISTINCT (season, team)) AS network_cars
    FROM members JOIN seats USING (driver) GROUP BY network
) USING (network)
