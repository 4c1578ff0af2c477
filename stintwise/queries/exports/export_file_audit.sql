-- uses: judged_lines
SELECT
    file_name, header_status, missing_columns,
    count(*) - 1 AS body_lines,
    count(*) FILTER (outcome = 'skipped') AS skipped_lines,
    count(*) FILTER (outcome = 'rejected') AS rejected_lines,
    count(*) FILTER (outcome = 'loaded') AS loaded_lines
FROM judged_lines
GROUP BY ALL
