-- uses: driver_scorecard
SELECT season, column_name, null_count, report_rows
FROM (
    UNPIVOT (
        SELECT season, count(*) AS report_rows, count(*) - count(COLUMNS(* EXCLUDE (season)))
        FROM (SELECT *, true AS cluster_id, true AS cluster_label FROM driver_scorecard)
        GROUP BY season
    )
    ON COLUMNS(* EXCLUDE (season, report_rows))
    INTO NAME column_name VALUE null_count
)
