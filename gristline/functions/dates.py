"""Date and time functions. All are independent of the session time zone and the system clock."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    lit,
    pmod,
    split_part,
    substring_index,
    timestamp_add,
    trunc,
    try_add,
    try_multiply,
    try_to_timestamp,
    unix_micros,
    weekday,
    when,
)

from gristline.functions.literals import ColumnOrName, as_column

SHORT_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"
DURATION_PATTERN = r"\A[0-9]{3,}:[0-5][0-9]:[0-5][0-9]\z"
THURSDAY = 3


def parse_birth_date(text: ColumnOrName, pivot_year: int = 2020) -> Column:
    """Parse an M/d/yy string as a date in the 100 years before `pivot_year`. Invalid dates return null."""
    month, day, short_year = (
        split_part(text, lit("/"), lit(part)) for part in (1, 2, 3)
    )
    year = pivot_year - 100 + pmod(short_year.try_cast("smallint") - pivot_year, 100)
    return when(
        as_column(text).rlike(SHORT_DATE_PATTERN),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def age_in_year(birth_date: ColumnOrName, year: int) -> Column:
    """Return the age reached in a calendar year, ignoring the month and day of birth."""
    return year - F.year(birth_date)


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC `timestamp_ntz`."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + expr(
        "INTERVAL '0.001' SECOND"
    ) * as_column(millis)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a UTC `timestamp_ntz` to epoch microseconds."""
    seconds = (as_column(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "decimal(18, 6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def parse_duration_seconds(text: ColumnOrName) -> Column:
    """Parse an hhh:mm:ss duration (three or more hour digits) into seconds. Invalid input returns null."""
    hours, minutes, seconds = (
        split_part(text, lit(":"), lit(part)).try_cast("bigint") for part in (1, 2, 3)
    )
    total = try_add(try_multiply(hours, lit(3600)), minutes * 60 + seconds)
    return when(as_column(text).rlike(DURATION_PATTERN), total)


def format_year_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a year-month string, e.g. '2019-08'."""
    return substring_index(as_column(timestamp).cast("date").cast("string"), "-", 2)


def parse_timestamp(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse a string as `timestamp_ntz` using a datetime pattern (ISO by default). Invalid input returns null."""
    if pattern is None:
        return as_column(text).try_cast("timestamp_ntz")
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return timestamp_add(
        "MICROSECOND", unix_micros(utc_timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def week_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(as_column(timestamp).cast("date"), "week")


def weekend_flag(timestamp: ColumnOrName) -> Column:
    """Return 1 for Friday through Sunday, otherwise 0."""
    return (weekday(timestamp) > THURSDAY).cast("int")
