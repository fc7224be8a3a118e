"""Joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from tillcast.operators.sizing import (
    fits_broadcast,
    with_reliable_size_estimate,
    shuffle_partitions,
)
from tillcast.sources.scratch import materialize

# Size salt buckets at a quarter of an average partition so they hash evenly across tasks.
PIECES_PER_TASK = 4


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    stored: bool = False,
    base: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup`` to ``rows``, using a broadcast join if it fits and a salted join otherwise.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Set ``stored`` if the lookup is read
    directly from files, so its size estimate is already reliable. When chaining joins, pass the
    first table as ``base``: hot keys are detected on it, which avoids recomputing earlier joins.
    """
    lookup = lookup if stored else with_reliable_size_estimate(lookup)
    if fits_broadcast(lookup, keys):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, base)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    base: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows to each bucket."""
    keys = list(keys)
    hot_keys = _hot_keys(rows if base is None else base, keys)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(F.broadcast(hot_keys), keys, "left")
        return joined_df.withColumn("_salt", salt).drop("_pieces")

    num_buckets = F.coalesce("_pieces", F.lit(1))
    # Null keys never match, so they can take any salt to spread them across tasks.
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    row_hash = _row_salt(rows)
    salted_df = add_salt(
        rows, F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, num_buckets))
    )
    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    # Force a sort-merge join, or Spark might broadcast a lookup that is only small on disk.
    return salted_df.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Find the keys that need more than one salt bucket, in one pass over the key columns.

    Each hot key covers a minimum fraction of all rows, so there are always fewer than
    ``PIECES_PER_TASK`` of them per shuffle partition. This bounds the broadcast size.
    """
    key_counts = rows.groupBy(keys).count()
    row_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    num_buckets = F.ceil(
        row_fraction * PIECES_PER_TASK * shuffle_partitions(rows.sparkSession)
    ).cast("int")
    return materialize(
        key_counts.select(*keys, num_buckets.alias("_pieces")).where("_pieces > 1")
    )


def _row_salt(rows: DataFrame) -> Column:
    """Return a per-row hash that is deterministic across task retries.

    The source partition ID is included to spread duplicate rows as well. Doubles are excluded
    because a recomputed floating-point sum can differ in its last digit.
    """
    exact_types = (IntegralType, DateType, StringType)
    hash_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, exact_types)
    ]
    return F.hash(F.spark_partition_id(), *hash_columns)
