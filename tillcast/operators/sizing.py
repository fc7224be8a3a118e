"""Size estimates for choosing between a small-table fast path and fully distributed execution."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillcast.sources.scratch import materialize

# Target compressed input size per task when per-row processing is expensive.
BYTES_PER_BUSY_TASK = 100_000

# Target rows per task for aggregations whose grouping keys are nearly unique.
GROUPED_ROWS_PER_TASK = 1_000_000

# Maximum in-memory size of a broadcast table, as a multiple of Spark's broadcast threshold.
BROADCAST_EXPANSION = 4

# Size of a row's fixed-width slot: a number, a null or a pointer to a variable-width value.
SLOT_BYTES = 8

_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_within_broadcast_threshold(df: DataFrame) -> bool:
    """Whether ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _broadcast_threshold(df.sparkSession)


def fits_broadcast(lookup: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether ``lookup`` is small enough to broadcast, both on disk and in memory.

    Parquet compresses repeated strings and arrays heavily, so a small table with variable-width
    non-key columns is scanned once to estimate its in-memory size.
    """
    if not is_within_broadcast_threshold(lookup):
        return False
    value_types = (field.dataType for field in lookup.schema if field.name not in keys)
    if not any(isinstance(data_type, _VARIABLE_WIDTH) for data_type in value_types):
        return True
    return estimate_memory_bytes(lookup) <= BROADCAST_EXPANSION * _broadcast_threshold(
        lookup.sparkSession
    )


def estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` in a single pass."""
    return df.agg(F.sum(_value_bytes(F.struct("*"), df.schema))).first()[0] or 0


def _value_bytes(value: Column, kind: DataType) -> Column:
    zero = F.lit(0).cast("long")
    match kind:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case ArrayType(elementType=element_type) if isinstance(
            element_type, _VARIABLE_WIDTH
        ):
            payload_bytes = F.aggregate(
                value, zero, lambda acc, x: acc + _value_bytes(x, element_type)
            )
        case ArrayType():
            payload_bytes = F.array_size(value).cast("long") * SLOT_BYTES
        case MapType():
            key_bytes = _value_bytes(F.map_keys(value), ArrayType(kind.keyType))
            payload_bytes = key_bytes + _value_bytes(
                F.map_values(value), ArrayType(kind.valueType)
            )
        case StructType():
            payload_bytes = sum(
                (_value_bytes(value[field.name], field.dataType) for field in kind),
                zero,
            )
        case _:
            payload_bytes = zero
    return SLOT_BYTES + F.coalesce(payload_bytes, zero)


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def with_reliable_size_estimate(df: DataFrame) -> DataFrame:
    """Return ``df`` with a size estimate that ``is_within_broadcast_threshold`` can rely on.

    Spark overestimates aggregates and joins by orders of magnitude, so a table estimated above the
    threshold is materialized to get its actual size on disk.
    """
    return df if is_within_broadcast_threshold(df) else materialize(df)


def repartition_for_grouping(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a materialized table based on row count, before a high-cardinality group-by.

    Otherwise Spark partially aggregates each file split in memory. It sizes splits and downstream
    tasks by compressed bytes, so a single task may get tens of millions of rows.
    """
    num_partitions = math.ceil(df.count() / GROUPED_ROWS_PER_TASK)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(max(num_partitions, parallelism), *keys)
        if num_partitions > 1
        else df
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a small input to parallelize an expensive or high-fan-out transformation.

    Spark would read it in a single task. A large input has enough splits and is returned unchanged.
    """
    num_partitions = min(
        estimate_size_bytes(df) // BYTES_PER_BUSY_TASK,
        shuffle_partitions(df.sparkSession),
    )
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1 and is_within_broadcast_threshold(df)
        else df
    )
