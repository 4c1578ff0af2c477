"""Read and write the CSV exports consumed by dashboards.

Files use the dashboard's header names (``LapTimeSec``); DataFrames use the library's column names
(``lap_time_sec``). A dataset is a folder with one ``year=<season>`` partition of part files per season.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise import schemas
from stintwise.functions.numeric import coerce_numeric
from stintwise.functions.text import empty_to_null
from stintwise.operators.joins import join_parameters
from stintwise.sources.season_folders import write_seasons

# Overrides for headers that aren't the column name in PascalCase.
_SHORT_HEADERS = {
    "session_type": "Session",
    "race_position": "Position",
    "event_location": "Location",
}

# RFC 4180 quoting. Spark's defaults escape with a backslash and trim spaces when writing.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files aren't splittable across tasks, so cap their size.
_MAX_ROWS_PER_FILE = 1_000_000
# The low 33 bits of ``monotonically_increasing_id`` hold the row number within a partition.
_ROW_ID_STRIDE = 2**33


def header_name(column: str) -> str:
    """Return the CSV header name for a column."""
    return _SHORT_HEADERS.get(column) or "".join(
        word.capitalize() for word in column.split("_")
    )


def missing_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null, since CSV can't distinguish them."""
    converters = {"double": coerce_numeric, "string": empty_to_null}
    return df.withColumns(
        {
            name: converters[dtype](F.col(name))
            for name, dtype in df.dtypes
            if dtype in converters
        }
    )


def write_csv(
    df: DataFrame,
    folder: str,
    order_by: Sequence[Column | str] = (),
    seasons: Sequence[int] | None = None,
) -> int:
    """Write a DataFrame as CSV partitioned by season, and return the number of rows written.

    Null, NaN and empty strings are all written as empty fields. With `order_by`, each season's rows are
    sorted across its part files in file name order. Overwrites the whole dataset by default. If `seasons`
    is given, only those partitions are overwritten, even if `df` has no rows for them.
    """
    output_df = missing_as_null(df.orderBy("season", *order_by) if order_by else df)
    options = {
        "format": "csv",
        "maxRecordsPerFile": _MAX_ROWS_PER_FILE,
        "lineSep": "\n",
        **_CSV_OPTIONS,
    }
    return write_seasons(
        output_df.toDF(*map(header_name, df.columns)), folder, seasons, **options
    )


def _cast_int_strict(name: str) -> Column:
    message = F.concat(
        F.lit(f"{header_name(name)} must be a whole number, but is "),
        F.col(name).cast("string"),
    )
    return (
        F.when(F.col(name) != F.rint(name), F.raise_error(message))
        .otherwise(F.col(name))
        .cast(schemas.INT)
    )


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read CSV files or datasets with an explicit schema.

    A header mismatch, a malformed row or a fractional value in an integer column fails the job.
    """
    # Other tools write integer columns containing nulls as floats (7.0), so these must be read as doubles.
    int_columns = [field.name for field in schema if field.dataType == schemas.INT]
    csv_types = {
        header_name(col.name): (
            schemas.DOUBLE if col.name in int_columns else col.dataType
        )
        for col in schema
    }
    options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "multiLine": True,
        "recursiveFileLookup": True,
    }
    df = (
        spark.read.schema(schemas.schema(**csv_types))
        .options(**options, **_CSV_OPTIONS)
        .csv(paths)
    )
    return missing_as_null(df.toDF(*schema.names)).withColumns(
        {name: _cast_int_strict(name) for name in int_columns}
    )


def _add_row_ids(df: DataFrame) -> DataFrame:
    """Add a ``row_id`` ordered by file name, then by row position. Relies on each file being read by one task."""
    offsets = [
        (name, index * _ROW_ID_STRIDE)
        for index, name in enumerate(sorted(df.inputFiles()))
    ]
    indexed = df.withColumns(
        {
            "_file": F.input_file_name(),
            "_row": F.monotonically_increasing_id() % _ROW_ID_STRIDE,
        }
    )
    joined = join_parameters(
        indexed,
        offsets,
        StructType.fromDDL("_file string, _start long"),
        ["_file"],
        "left",
    )
    return joined.select((F.col("_start") + F.col("_row")).alias("row_id"), *df.columns)


def _read_with_row_ids(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read a lap table whose first column is an ID. If the files lack that column, generate IDs in file order."""
    id_field, *data_fields = schema
    header = spark.read.option("recursiveFileLookup", True).text(paths).first()
    if header is None or header.value.startswith(header_name(id_field.name)):
        return read_csv(spark, paths, schema).withColumnRenamed(id_field.name, "row_id")
    return _add_row_ids(read_csv(spark, paths, StructType(data_fields)))


def scan_raw_laps(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw race or qualifying CSV exports written by the ingest job or another tool."""
    return _read_with_row_ids(spark, paths, schemas.INGESTED_LAPS)


def scan_lap_facts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read a lap fact table from CSV written by the cleaning job or another tool."""
    return _read_with_row_ids(spark, paths, schemas.LAP_FACTS)
