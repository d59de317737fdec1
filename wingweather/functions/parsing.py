"""Parse text fields into typed values. Invalid values become null instead of raising errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

# Strings that represent a missing value in the source data.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Regex patterns for validating a field's format.
ISO_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}T{_TIME_PATTERN}"
DATE_OR_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.[0-9]+)?)?"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def has_value(text: str) -> Column:
    """Check that the field is neither null nor a null token."""
    return F.expr(f"coalesce({_not_null_token_sql(text, NULL_TOKENS)}, false)")


def matches_pattern(text: str, pattern: str) -> Column:
    """Check whether the entire text matches the regex pattern."""
    return F.expr(_matches_pattern_sql(text, pattern))


def parse_iso_timestamp(text: str) -> Column:
    """Parse a yyyy-MM-ddTHH:mm:ss timestamp, or return null if it is invalid."""
    return F.expr(parse_iso_timestamp_sql(text))


def parse_iso_timestamp_sql(text: str) -> str:
    """Return `parse_iso_timestamp` as a SQL expression, for use inside a lambda."""
    return f"try_cast(if({_matches_pattern_sql(text, ISO_TIMESTAMP_PATTERN)}, {text}, NULL) AS TIMESTAMP_NTZ)"


def parse_compact_date(text: str) -> Column:
    """Parse a yyyyMMdd date into a timestamp at midnight, or return null if it is invalid."""
    date_parts = f"substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2)"
    iso_date = f"if({_matches_pattern_sql(text, '(?!0000)[0-9]{8}')}, concat_ws('-', {date_parts}), NULL)"
    return F.expr(f"try_cast({iso_date} AS TIMESTAMP_NTZ)")


def parse_timestamp(text: str, time_format: str) -> Column:
    """Parse a timestamp using a Spark datetime pattern. Two-digit years map to 1969-2068."""
    utc_ts = F.try_to_timestamp(F.expr(f"{text} || ' Z'"), F.lit(f"{time_format} X"))
    since_epoch = F.unix_micros(utc_ts) * F.expr("INTERVAL '0.000001' SECOND")
    ts = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    if "yyyy" in time_format:
        return ts
    return F.when(F.year(ts) >= 2069, ts - F.expr("INTERVAL 100 YEAR")).otherwise(ts)


def cast_field(
    text: str,
    target_field: StructField,
    pattern: str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> Column:
    """Cast and alias the text to `target_field`, optionally requiring it to match `pattern`."""
    is_valid = (
        _matches_pattern_sql(text, pattern)
        if pattern
        else _not_null_token_sql(text, null_tokens)
    )
    value = f"if({is_valid}, {text}, NULL)"
    if not isinstance(target_field.dataType, StringType):
        value = f"try_cast({value} AS {target_field.dataType.simpleString()})"
    return F.expr(f"{value} AS {target_field.name}")


def _not_null_token_sql(text: str, tokens: Sequence[str]) -> str:
    # `NOT IN` generates so much code per column that the JVM stops compiling a wide projection.
    return f"NOT array_contains(array({', '.join(map(repr, tokens))}), {text})"


def _matches_pattern_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"
