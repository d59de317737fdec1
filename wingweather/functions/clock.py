"""Validation and parsing of a report's time of day, a free-text field expected to be HH:MM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wingweather.functions.times import at_time_of_day

# The validation rule: the text ends with 00:00 to 19:59, or starts with 20:00 to 23:59.
# The anchoring is asymmetric (' 13:31' passes, '13:31 ' fails), and published figures depend on it.
VALID_PATTERN = r"[01][0-9]:[0-5][0-9]\z|\A2[0-3]:[0-5][0-9]"

# An hour (0-23) and a minute (0-59) at the start of the text, each a complete digit sequence.
_LEADING_TIME_PATTERN = r"\A\s*0*(2[0-3]|1?[0-9]):0*([1-5]?[0-9])(?![0-9])"
# H:MM or HH:MM with optional leading and trailing spaces.
_LENIENT_TIME_PATTERN = r"\A *(2[0-3]|[01]?[0-9]):([0-5][0-9]) *\z"


def passes_validation(time_text: str) -> Column:
    """Check whether the text passes the validation rule. Returns null for null input."""
    return F.expr(f"{time_text} RLIKE r'{VALID_PATTERN}'")


def is_parseable(time_text: str) -> Column:
    """Check for a valid leading hour and minute. '113:31' passes validation but does not parse."""
    return F.expr(f"{time_text} RLIKE r'{_LEADING_TIME_PATTERN}'")


def parse_incident_time(date_col: str, time_text: str) -> Column:
    """Combine the date with the text's leading hour and minute, or return null if unparseable."""
    return _parse_time_with_pattern(_LEADING_TIME_PATTERN, date_col, time_text)


def parse_time_lenient(date_col: str, time_text: str) -> Column:
    """Combine the date with an H:MM or HH:MM time, or return null if unparseable.

    Accepts values that fail validation, such as '9:05' and '13:31 '.
    """
    return _parse_time_with_pattern(_LENIENT_TIME_PATTERN, date_col, time_text)


def split_time_part(time_text: str, index: int) -> Column:
    """Return the colon-separated part at the zero-based `index`, or null if out of range."""
    return F.expr(f"get(split({time_text}, ':'), {index})")


def _parse_time_with_pattern(pattern: str, date_col: str, time_text: str) -> Column:
    hour, minute = (
        f"CAST(nullif(regexp_extract({time_text}, r'{pattern}', {group}), '') AS INT)"
        for group in (1, 2)
    )
    return at_time_of_day(date_col, hour, minute)
