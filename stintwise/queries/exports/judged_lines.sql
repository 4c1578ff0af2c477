-- Every line of the old exports with its file's header status, its 18 fields in the usual order, and its outcome.
WITH split_lines AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+')
            THEN list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            ) END AS fields,
        string_split(
            'Driver,Team,LapNumber,LapTime,Sector1Time,Sector2Time,Sector3Time,Compound,Stint,Position,'
            || 'TrackStatus,IsAccurate,Season,RaceName,Circuit,Location,Country,Session', ','
        ) AS expected
    FROM export_lines
),
headers AS (
    SELECT file_name, line_no AS header_no, line_text AS header_text, fields AS header_names
    FROM split_lines
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
),
bound AS (
    SELECT
        *,
        CASE
            WHEN header_names = expected THEN 'expected'
            WHEN list_has_all(header_names, ['Driver', 'LapTime']) THEN 'drifted'
            ELSE 'unusable'
        END AS header_status,
        18 - list_count(list_transform(expected, lambda e: list_position(header_names, e))) AS missing_columns,
        list_transform(expected, lambda e: nullif(fields[list_position(header_names, e)], '')) AS v
    FROM split_lines JOIN headers USING (file_name)
)
SELECT
    file_name, line_no, line_text, header_status, missing_columns::INTEGER AS missing_columns, v,
    CASE
        WHEN header_status = 'unusable' THEN 'unusable header'
        WHEN line_text IN ('', header_text) THEN NULL
        WHEN fields IS NULL THEN 'broken quoting'
        WHEN len(fields) <> len(header_names) THEN 'wrong field count'
        WHEN NOT regexp_full_match(v[3], '\d{1,9}(\.0)?') THEN 'unreadable lap_number'
        WHEN NOT regexp_full_match(v[9], '\d{1,9}(\.0)?') THEN 'unreadable stint'
        WHEN NOT regexp_full_match(v[10], '\d{1,9}(\.0)?') THEN 'unreadable race_position'
        WHEN NOT regexp_full_match(v[13], '\d{1,9}(\.0)?') THEN 'unreadable season'
        WHEN lower(v[12]) NOT IN ('true', 'false') THEN 'unreadable is_accurate'
    END AS reason,
    CASE
        WHEN line_no = header_no THEN 'header'
        WHEN reason IS NOT NULL THEN 'rejected'
        WHEN line_text IN ('', header_text) THEN 'skipped'
        ELSE 'loaded'
    END AS outcome
FROM bound
