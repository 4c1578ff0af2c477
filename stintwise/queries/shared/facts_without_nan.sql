SELECT * REPLACE (
    if(isnan(lap_time_sec), NULL, lap_time_sec) AS lap_time_sec,
    if(isnan(normalized_pace), NULL, normalized_pace) AS normalized_pace,
    if(isnan(sector1_sec), NULL, sector1_sec) AS sector1_sec,
    if(isnan(sector2_sec), NULL, sector2_sec) AS sector2_sec,
    if(isnan(sector3_sec), NULL, sector3_sec) AS sector3_sec
)
FROM lap_facts
