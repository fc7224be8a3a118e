"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each (key, shard) pair is scored by its hash, scaled by the shard's weight, and the key is assigned
to the highest-scoring shard. Scores are independent of the other shards, so adding a shard only
moves records into that shard, and removing one only moves its own records. Each shard receives a
fraction of the keys proportional to its weight.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.expressions import let, random_sort_key, uniform
from tillcast.llm.numbering import with_exclusive_prefix_sums
from tillcast.sources.scratch import scratch_path


def equal_weights(n_shards: int) -> dict[int, float]:
    return dict.fromkeys(range(n_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for ``key``. Keys are hashed as strings, so 7 and "7" get the same shard."""
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be a shard, and every weight must be positive and finite"
        )
    shard_ids = F.lit(list(weights))
    shard_weights = F.lit([float(weight) for weight in weights.values()])

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard: Column, weight: Column) -> Column:
            score = -weight / F.log(uniform(key_hash, shard))
            return F.struct(score.alias("amount"), shard.alias("shard"))

        return F.array_max(F.zip_with(shard_ids, shard_weights, score_shard))["shard"]

    return let(F.xxhash64(key.cast("string")), select_shard)


def assign_shards(
    records: DataFrame,
    weights: Mapping[int, float],
    *,
    id_column: str = "doc_id",
    key_column: str | None = None,
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    The shard key defaults to the id; set ``key_column`` to co-locate records by another column.
    Slots are ordered by a hash of the id, so no single task holds an entire shard or key.

    Null keys all map to one shard. Duplicate rows are preserved in adjacent slots. Empty input
    returns an empty result. Existing ``shard`` and ``slot`` columns are overwritten; all other
    columns pass through.
    """
    assigned = records.withColumn(
        "shard", shard_for_key(F.col(key_column or id_column), weights)
    )
    return with_exclusive_prefix_sums(
        assigned,
        {"slot": F.lit(1)},
        ["shard"],
        random_sort_key(id_column),
        ties=[id_column],
        largest_share=(
            1.0 if key_column else max(weights.values()) / sum(weights.values())
        ),
    )


def write_shards(assigned: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``assign_shards`` output to new ``shard=N`` partition directories and read it back."""
    spark = assigned.sparkSession
    path = path or scratch_path(spark)
    assigned.write.partitionBy("shard").parquet(path)
    return spark.read.schema(assigned.schema).parquet(path)


def find_records_to_move(
    assigned: DataFrame, new_weights: Mapping[int, float], key_column: str = "doc_id"
) -> DataFrame:
    """Return the records whose shard changes under ``new_weights``, with their ``new_shard``."""
    reassigned = assigned.withColumn(
        "new_shard", shard_for_key(F.col(key_column), new_weights)
    )
    return reassigned.where(F.col("new_shard") != F.col("shard"))
