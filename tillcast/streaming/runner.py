"""Shared streaming utilities: file sources, state store settings and a restartable query runner.

A job processes all available input and then stops. When rerun with the same output folder, it
resumes from its checkpoint, so it can be scheduled at any interval.

No job uses a watermark: shops may resend or correct any month at any time, and late records must
not be dropped. State is therefore unbounded, and is stored in RocksDB rather than on the heap.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillcast.columns import RECORD_ID
from tillcast.operators.sizing import shuffle_partitions
from tillcast.session import default_settings
from tillcast.sources.schemas import schema_ddl
from tillcast.sources.scratch import job_folder, scratch_released
from tillcast.sources.stored_tables import KeyedTable
from tillcast.sources.tables import locate_inputs

# A backlog is processed in micro-batches of this many input bytes per shuffle partition, which
# keeps the cluster busy and bounds the cost of a retry.
BATCH_BYTES_PER_TASK = 128 * 2**20

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchWriter = Callable[[DataFrame, str], None]


def stream_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the folder for a streaming job's checkpoint and tables."""
    return f"{job_folder(spark, output_dir)}/streams/{name}"


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    max_bytes = BATCH_BYTES_PER_TASK * shuffle_partitions(spark)
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``TABLE.parquet`` as a stream: a folder that files are added to, or a single file."""
    name = f"{table}.parquet"
    locate_inputs(spark, data_dir, {table: [name]})
    # The file source accepts only folders and globs; braces turn a plain file name into a glob.
    return (
        create_file_stream_reader(spark)
        .schema(schema_ddl(table))
        .parquet(f"{data_dir}/{{{name}}}")
    )


def read_feed_stream(
    spark: SparkSession, data_dir: str, where: Column | None = None
) -> DataFrame:
    """Stream the sales feed, optionally filtered by ``where``, and deduplicate it by record ID.

    Stateful deduplication has no map-side step, so a producer that keeps resending one record would
    skew a single task. Duplicates within an Arrow batch are therefore dropped before the shuffle.
    """

    # Nested so that it is pickled by value and executors don't need this package installed.
    def deduplicate_batches(batches):
        for batch in batches:
            _, first_indices = np.unique(batch[RECORD_ID].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    feed = read_table_stream(spark, data_dir, "sales_feed")
    filtered_feed = feed if where is None else feed.where(where)
    return filtered_feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        [RECORD_ID]
    )


def upsert_stream_aggregate(
    aggregate: DataFrame, keys: list[str], folder: str
) -> DataFrame:
    """Upsert a streaming aggregate's updated groups into a keyed table and return its contents."""
    table = KeyedTable(
        aggregate.sparkSession, f"{folder}/table", aggregate.schema.toDDL(), keys
    )
    run_stream(aggregate, folder, table.upsert)
    return table.read()


def run_stream(stream: DataFrame, folder: str, batch_writer: BatchWriter) -> None:
    """Process all available input, passing each batch's new or updated rows to ``batch_writer``.

    After a failure Spark replays the last batch with the same tag, so table writes are idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits the state, so force it once even if nothing is written.
        batch_df.persist().count()
        try:
            with scratch_released(batch_df.sparkSession):
                batch_writer(batch_df, f"batch-{batch_id}")
        finally:
            batch_df.unpersist()

    stream_writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
    )
    with default_settings(stream.sparkSession, STATE_SETTINGS):
        query = stream_writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
