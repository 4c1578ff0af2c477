"""Strict parsers for string fields in timing feeds and CSV exports.

A field is parsed only if it fully matches the expected format; anything else becomes null. Spark's casts
are more lenient (they trim spaces and accept ``yes`` as true), which would hide malformed records.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_ANY_DURATION = r"(?:\d{1,3} days? )?(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
# Fast path: nearly all durations use this format. Trying it first makes matching a third faster.
_COMMON_DURATION = r"0 days 00:0\d:[0-5]\d\.\d\d\d\d\d\d"
_DURATION = rf"\A(?:{_COMMON_DURATION}|{_ANY_DURATION})\z"
_INTEGER = r"\A\d{1,9}(?:\.0)?\z"

# A date with no DST or other UTC offset transition in any time zone.
REFERENCE_DATE = "2002-01-16"

# Possessive quantifiers keep the matcher from recursing or backtracking on very long lines.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_CSV_LINE = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"


def duration_micros(text: Column) -> Column:
    """Parse a duration such as ``0 days 00:01:27.412000`` or ``00:01:27`` into integer microseconds."""
    has_zero_days = text.startswith("0 ") | ~text.contains(" ")
    days = F.when(has_zero_days, 0).otherwise(
        F.substring_index(text, " ", 1).try_cast("long")
    )
    # Parsing the time with a single timestamp cast is much cheaper than casting each component.
    timestamp = F.concat(
        F.lit(f"{REFERENCE_DATE} "), F.substring_index(text, " ", -1)
    ).try_cast("timestamp")
    micros_since_midnight = F.unix_micros(timestamp) - F.unix_micros(
        F.lit(REFERENCE_DATE).cast("timestamp")
    )
    return F.when(text.rlike(_DURATION), days * MICROS_PER_DAY + micros_since_midnight)


def seconds(micros: Column | str) -> Column:
    """Convert microseconds to seconds."""
    return F.try_divide(micros, F.lit(float(MICROS_PER_SECOND)))


def duration_seconds(text: Column) -> Column:
    """Parse a duration into seconds, returning null if it is malformed."""
    return seconds(duration_micros(text))


def is_integer(text: Column) -> Column:
    """Return whether the string is a non-negative integer. Exports format these as ``7`` or ``7.0``."""
    return text.rlike(_INTEGER)


def whole_number(text: Column) -> Column:
    """Parse a non-negative integer, returning null if it is malformed."""
    return F.when(is_integer(text), F.substring_index(text, ".", 1).try_cast("int"))


def is_boolean(text: Column) -> Column:
    """Return whether the string is ``true`` or ``false`` (case-insensitive)."""
    return F.lower(text).isin("true", "false")


def flag(text: Column) -> Column:
    """Parse a boolean, returning null if it is malformed."""
    return F.when(is_boolean(text), text.try_cast("boolean"))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalise_label(label: Column) -> Column:
    """Uppercase a category such as a tyre compound. Whitespace is preserved, so padded labels stay distinct."""
    return F.upper(label.cast("string"))


def loose_name(name: Column | str) -> Column:
    """Trim a name and lowercase its ASCII letters, for detecting spelling variants."""
    return F.translate(
        F.trim(name), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, returning null if its quoting is malformed.

    ``from_csv`` is unsuitable because it requires a fixed schema and silently repairs stray quotes.
    """

    def unquote(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"), 1
    )
    fast_path = F.when(~line.contains('"'), F.split(line, ","))
    return fast_path.when(line.rlike(_CSV_LINE), F.transform(raw_fields, unquote))
