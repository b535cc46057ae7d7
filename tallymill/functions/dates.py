"""Convert strings and timestamps to dates, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_extract,
    try_to_date,
    unix_seconds,
)

_DATE_PATTERN = r"(?s)\A\s*((?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T].*|\s*)\z"


def typed_day(text: Column) -> Column:
    """Parse a date string such as "2024-3-05", returning null for other formats and invalid dates.

    Surrounding whitespace is ignored, as is any suffix separated from the date by a space or a "T".
    """
    return try_to_date(regexp_extract(text, _DATE_PATTERN, 1))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    seconds = unix_seconds(timestamp)
    return date_from_unix_date(floor(seconds / (24 * 60 * 60)).cast("int"))
