SELECT season, count(*) AS row_count, (SELECT count(*) - 1 FROM (DESCRIBE lap_facts))::INTEGER AS column_count
FROM lap_facts
GROUP BY season
