"""A permissive reader for legacy CSV exports with schema drift and malformed lines.

Files are provided as numbered lines. Each line is validated independently against its file's header, so
large files are parsed in parallel and a bad line or file doesn't affect the others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.text import csv_fields, empty_to_null
from stintwise.laps.fields import (
    DURATIONS,
    INTEGER_COLUMNS,
    duration_columns,
    typed_columns,
    unreadable_field,
)
from stintwise.operators.joins import join_summary
from stintwise.schemas import RAW_COLUMNS
from stintwise.sources.csv_files import header_name

LOADED = "loaded"
SKIPPED = "skipped"
REJECTED = "rejected"

EXPECTED_HEADER = [header_name(column) for column in RAW_COLUMNS.names]
LAP_COLUMNS = [
    "file_name",
    "line_no",
    *(DURATIONS.get(column, column) for column in RAW_COLUMNS.names),
]

_NUMERIC_COLUMNS = (*INTEGER_COLUMNS, "season")


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line, its status, and the 1-based position of each expected column (0 if absent)."""
    first_lines = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    names = F.col("names")
    expected = F.lit(EXPECTED_HEADER)
    is_usable = F.array_contains(names, "Driver") & F.array_contains(names, "LapTime")
    status = (
        F.when(names == expected, "expected")
        .when(is_usable, "drifted")
        .otherwise("unusable")
    )
    missing_columns = F.coalesce(F.array_except(expected, names), expected)
    return (
        join_summary(lines, first_lines, ["file_name", "line_no"], "semi")
        .withColumn("names", csv_fields(F.col("line_text")))
        .select(
            "file_name",
            F.col("line_no").alias("header_line_no"),
            F.col("line_text").alias("header_text"),
            status.alias("header_status"),
            F.array_size(missing_columns).alias("missing_columns"),
            F.array_size(names).alias("header_width"),
            F.transform(
                expected, lambda name: F.array_position(names, name).cast("int")
            ).alias("places"),
        )
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Split each line into string fields, and add its ``outcome`` and any rejection ``reason``.

    Header lines have a null outcome, and have a reason only if the header is unusable.
    """
    text = F.col("line_text")
    is_empty_or_header = (text == "") | (text == F.col("header_text"))
    reason = (
        F.when(F.col("header_status") == "unusable", "unusable header")
        .when(is_empty_or_header, None)
        .when(F.col("fields").isNull(), "broken quoting")
        .when(F.array_size("fields") != F.col("header_width"), "wrong field count")
        .otherwise(F.concat(F.lit("unreadable "), unreadable_field(_NUMERIC_COLUMNS)))
    )
    outcome = (
        F.when(F.col("line_no") == F.col("header_line_no"), None)
        .when(F.col("reason").isNotNull(), REJECTED)
        .when(is_empty_or_header, SKIPPED)
        .otherwise(LOADED)
    )
    return (
        join_summary(lines, parse_file_headers(lines), ["file_name"])
        .withColumn("fields", csv_fields(text))
        .withColumn(
            "bound",
            F.transform(
                "places", lambda position: empty_to_null(F.get("fields", position - 1))
            ),
        )
        .withColumns(
            {
                column: F.get("bound", index)
                for index, column in enumerate(RAW_COLUMNS.names)
            }
        )
        .withColumn("reason", reason)
        .withColumn("outcome", outcome)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Apply `classify_lines` and cast the lap columns. Raw text is kept only for lines with a ``reason``."""
    return (
        classify_lines(lines)
        .withColumns(typed_columns(_NUMERIC_COLUMNS) | duration_columns())
        .withColumn(
            "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
        )
        .select(*LAP_COLUMNS, "outcome", "reason", "line_text")
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header status and body line counts by outcome."""
    return (
        classify_lines(lines)
        .groupBy("file_name", "header_status", "missing_columns")
        .agg(
            F.count("outcome").alias("body_lines"),
            *(
                F.count_if(F.col("outcome") == label).alias(f"{label}_lines")
                for label in (SKIPPED, REJECTED, LOADED)
            ),
        )
    )
