"""Numeric parsing for dirty input. Invalid and non-finite values become null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

# Spark's built-in cast is too permissive: it also accepts '350d', '0x1p9' and 'NaN'.
DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Return the value as a double, or null if it is NaN or infinite."""
    # x % inf is x for finite x and NaN otherwise. Unlike a CASE, it evaluates x only once.
    return F.nanvl(value % math.inf, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, decimal point, exponent and surrounding whitespace."""
    return finite(
        F.when(_is_all_digits(text) | text.rlike(DECIMAL_PATTERN), text).try_cast(
            "double"
        )
    )


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    return F.when(_is_all_digits(text) | text.rlike(INTEGER_PATTERN), text).try_cast(
        "bigint"
    )


def to_number(value: Column, data_type: DataType) -> Column:
    """Convert a numeric or string column to a finite double."""
    if isinstance(data_type, NumericType):
        return finite(value)
    return parse_number(value.cast("string"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if it is not finite, so a zero area gives a null price instead of infinity."""
    return finite(F.try_divide(numerator, denominator))


def sql_double(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"double('{float(value)!r}')"


def _is_all_digits(text: Column) -> Column:
    """Check for digit-only strings. This fast path lets most values skip the much slower regex."""
    return F.ltrim(text, F.lit("0123456789")) == ""
