"""Column expressions shared by the corpus operators."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace.
WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def words(text: Column | str) -> Column:
    """Split text into words. Null input gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact even beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def random_sort_key(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom integer in [0, 2**63 - 1]."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 1)


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(2**52)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's inclusive prefix scan in O(n log n), versus O(n^2) for appending."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1)))
        return F.aggregate(steps, array, scan_step)

    return let(values, scan)


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Generate temporary column names that do not collide with existing columns in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]
