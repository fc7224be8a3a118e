"""Conversions between month blocks and calendar dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Block 0 is January of this year.
EPOCH_YEAR = 2013


def block_year(block: Column) -> Column:
    return (F.floor(block / 12) + EPOCH_YEAR).cast("int")


def block_month(block: Column) -> Column:
    """Return the zero-based month of the year (0 for January, 11 for December)."""
    return F.pmod(block, F.lit(12))


def block_calendar(block: Column) -> dict[str, Column]:
    return {"year": block_year(block), "month": block_month(block)}


def block_of(date: Column) -> Column:
    return (F.year(date) - EPOCH_YEAR) * 12 + F.month(date) - 1
