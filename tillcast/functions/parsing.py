"""Strict parsers for CSV fields. Each returns null for input that is invalid for its type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats. Anchored with ``\z`` because ``$`` would allow a trailing newline.
INTEGER_PATTERN = r"\A-?[0-9]+(\.0)?\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
DAY_FIRST_DATE_PATTERN = r"\A[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4}\z"


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse integers like ``2`` or ``2.0`` without a double cast, which would round 64-bit ids."""
    return F.when(
        text.rlike(INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast(data_type)
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_decimal_number(text: Column) -> Column:
    """Parse plain decimal notation: no exponent, decimal comma or thousands separator."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid ``dd.MM.yyyy`` date, regardless of the session's time parser policy."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(text.rlike(DAY_FIRST_DATE_PATTERN), iso_date.try_cast("date"))
