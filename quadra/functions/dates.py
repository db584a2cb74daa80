"""Date parsing and formatting expressions. Invalid dates become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_YEAR = 1970
DEFAULT_MONTH = 1

# 1677-10 to 2262-04, as 12 * year + month: the range of a nanosecond timestamp. This keeps the
# panel loadable by any dataframe library and rejects mistyped years such as 23 or 9999.
MIN_MONTH_INDEX = 12 * 1677 + 10
MAX_MONTH_INDEX = 12 * 2262 + 4

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)?\z"


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the given year and month. Fractions are truncated and nulls use the defaults."""
    year = F.coalesce(year, F.lit(DEFAULT_YEAR)).try_cast("int")
    month = F.coalesce(month, F.lit(DEFAULT_MONTH)).try_cast("int")
    is_valid = month.between(1, 12) & (year.cast("bigint") * 12 + month).between(
        MIN_MONTH_INDEX, MAX_MONTH_INDEX
    )
    return F.make_date(F.when(is_valid, year), month, F.lit(1))


def parse_day(text: Column, pattern: str | None = None) -> Column:
    """Parse a date using the given Spark datetime pattern, or strict YYYY-MM-DD by default."""
    if pattern:
        return F.try_to_timestamp(text, F.lit(pattern)).cast("date")
    return F.when(text.rlike(ISO_DATE_PATTERN), text).try_cast("date")


def parse_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Like ``parse_day``, but allow a time after a space or a T and return a timestamp without time zone."""
    if pattern:
        return F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz")
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text).try_cast("timestamp_ntz")


def format_day(day: Column | str) -> Column:
    """Format a date as YYYY-MM-DD."""
    return F.to_date(day).cast("string")


def month_key(day: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return F.date_format(day, "yyyy-MM")


def to_month_index(day: Column | str) -> Column:
    """Convert a date to a sequential month index, ``12 * year + month``."""
    return F.year(day) * 12 + F.month(day)
