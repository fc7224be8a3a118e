"""Mix sources to target weights, using a splitting tree to assign document blocks to shards.

1. ``compute_source_targets`` converts weights to word counts, subject to an epoch limit.
2. Each source's documents are hashed into blocks. The blocks are reshuffled for every epoch, and
   the number of blocks needed to reach the target is the source's exact quota.
3. ``split_quotas`` gives each shard a disjoint range of each source's permuted blocks.
4. Each shard shuffles the documents of its own blocks.

Planning uses only blocks and sources; documents are shuffled once to join with the sampled blocks
and once into their shard. All randomness is a hash of the seed and the ids, so reruns and task
retries are deterministic. A source may be of any size, but the number of sources should stay in the
thousands, since each tree node holds one count per source.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.expressions import WHITE_SPACE, random_sort_key
from tillcast.llm.numbering import with_exclusive_prefix_sums
from tillcast.llm.splitting_tree import split_quotas
from tillcast.operators.joins import join_lookup
from tillcast.sources.scratch import materialize

MIN_SHARDS = 64
WORDS_PER_SHARD = 2**24


def cyclic_weights(cycle: Sequence[float]) -> Column:
    """Assign weights from ``cycle`` round-robin to the sources in code point order, nulls last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.lit([float(weight) for weight in cycle])[rank % len(cycle)]


def compute_source_targets(
    documents: DataFrame,
    weight: Column,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    size_column: str = "size",
    source_column: str = "source",
) -> DataFrame:
    """Return one row per source: ``source, source_size, target``.

    Allocates ``budget`` times the total word count by ``weight``, an expression over ``source`` and
    ``source_size``. Each target is capped at ``max_epochs`` times its source's size; the excess is
    redistributed by weight among the others. A null source is treated as a regular source, a null
    size counts as 0, and a source without a positive weight gets a target of 0.
    """
    sources = documents.groupBy(F.col(source_column).alias("source")).agg(
        F.sum(_size(size_column)).alias("source_size")
    )
    weighted = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    cap = (F.col("source_size") * max_epochs).cast("double")

    # Sources reach their cap in this order. Assuming that exactly the preceding sources are capped
    # never overestimates the words per unit of weight, so the maximum estimate is the true value.
    by_cap = Window.orderBy(F.try_divide(cap, "weight").asc_nulls_last(), "source")
    preceding_rows = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def sum_preceding(value: Column | str) -> Column:
        return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0.0))

    words_left = F.sum("source_size").over(all_rows) * float(budget) - sum_preceding(
        cap
    )
    weight_left = F.sum("weight").over(all_rows) - sum_preceding("weight")
    words_per_weight = F.when(
        F.col("weight") > 0, F.try_divide(words_left, weight_left)
    ).otherwise(0.0)
    target = F.least(cap, F.col("weight") * F.max("level").over(all_rows))
    estimates = weighted.withColumn("level", words_per_weight)
    return materialize(
        estimates.select("source", "source_size", target.alias("target"))
    )


def mix_sources(
    documents: DataFrame,
    targets: DataFrame,
    *,
    shards: int | None = None,
    block_words: int = 4096,
    whole_documents: bool = True,
    seed: int = 0,
    id_column: str = "doc_id",
    size_column: str = "size",
    source_column: str = "source",
) -> DataFrame:
    """Sample documents to meet the targets from ``compute_source_targets``, one row per sample.

    Returns ``shard``, ``position`` (0-based within the shard), ``epoch``, ``taken`` (word count)
    and the input row as the struct ``document``, which avoids column name collisions. Each source
    ends within half a document of its target. If ``whole_documents`` is false, its last document is
    only partly used (see ``truncate_to_words``), and it ends within half a word.

    Documents with no words, or from sources without a target, are never sampled. Duplicate rows
    and rows with a null id are treated like any others. Empty input gives an empty result.
    """
    keyed_docs = documents.select(
        F.to_json(F.array(source_column)).alias("stream"),
        random_sort_key(F.lit(seed), id_column).alias("lot"),
        _size(size_column).alias("size"),
        F.struct("*").alias("document"),
    )
    streams = targets.where("target > 0").select(
        F.to_json(F.array("source")).alias("stream"),
        F.round("target").cast("long").alias("goal"),
        F.ceil(F.col("source_size") / block_words).alias("blocks"),
        "source_size",
    )
    total_blocks = F.sum(F.col("blocks") * (_last_epoch() + 1))
    stats = streams.agg(F.sum("goal"), F.max("blocks") / total_blocks)
    total_words, largest_share = (value or 0 for value in stats.first())
    if shards is None:
        shards = max(MIN_SHARDS, math.ceil(total_words / WORDS_PER_SHARD))
    if shards < 1 or block_words < 1:
        raise ValueError("shards and block_words must be positive")

    def assign_blocks(df: DataFrame) -> DataFrame:
        with_targets = join_lookup(df, streams, ["stream"], "inner")
        # Empty documents would skew a block, so each gets its own block that is never sampled.
        block = F.when(F.col("size") > 0, F.col("lot") % F.col("blocks"))
        return with_targets.withColumn("block", F.coalesce(block, F.bitwise_not("lot")))

    sampled_blocks = _sample_blocks(
        assign_blocks(keyed_docs.drop("document")), seed, largest_share
    )
    shard_assignments = materialize(
        _assign_blocks_to_shards(sampled_blocks, shards, seed)
    )
    candidates = assign_blocks(keyed_docs).join(shard_assignments, ["stream", "block"])

    by_block = Window.partitionBy("stream", "block", "epoch").orderBy("lot", "size")
    cumulative_window = by_block.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    size = F.col("size")
    words_left = F.col("wanted") - F.sum(size).over(cumulative_window) + size
    words_taken = (
        F.when(2 * words_left >= size, size)
        if whole_documents
        else F.least(words_left, size)
    )
    sampled_docs = candidates.withColumn("taken", words_taken).where("taken > 0")

    by_shard = Window.partitionBy("shard").orderBy(
        F.xxhash64("lot", "epoch"), "stream", "taken"
    )
    position = (F.row_number().over(by_shard) - 1).cast("long")
    return sampled_docs.select(
        "shard", position.alias("position"), "epoch", "taken", "document"
    )


def truncate_to_words(text: Column, count: Column) -> Column:
    """Truncate ``text`` after its ``count``-th word, for a partially sampled document."""
    word_end = f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])"
    return F.array_join(F.slice(F.split(text, word_end), 1, count.cast("int")), "")


def _size(column: str) -> Column:
    return F.greatest(F.col(column).cast("long"), F.lit(0))


def _last_epoch() -> Column:
    return F.floor(F.col("goal") / F.col("source_size")).cast("int")


def _sample_blocks(df: DataFrame, seed: int, largest_share: float) -> DataFrame:
    """Return the blocks that each stream needs, with their ``rank`` in their epoch's permutation.

    ``wanted`` is the number of words that the stream still needs before the block is sampled.
    """
    blocks = df.groupBy("stream", "block", "goal", "source_size").agg(
        F.sum("size").alias("size")
    )
    epochs = F.sequence(F.lit(0), _last_epoch())
    permuted = with_exclusive_prefix_sums(
        materialize(blocks.where("size > 0")).withColumn("epoch", F.explode(epochs)),
        {"rank": F.lit(1), "words_before": F.col("size")},
        ["stream", "epoch"],
        random_sort_key(F.lit(seed), "stream", "epoch", "block"),
        ties=["block"],
        largest_share=largest_share,
    )
    words_left = (
        F.col("goal") - F.col("epoch") * F.col("source_size") - F.col("words_before")
    )
    candidates = permuted.select(
        "stream", "epoch", "block", "rank", words_left.alias("wanted")
    )
    return materialize(candidates.where("wanted > 0"))


def _assign_blocks_to_shards(
    sampled_blocks: DataFrame, shards: int, seed: int
) -> DataFrame:
    """Assign each sampled block to a shard, with a separate quota per source and epoch."""
    keyed = sampled_blocks.withColumn("pass", F.struct("stream", "epoch"))
    quotas = keyed.groupBy(F.col("pass").alias("stream")).agg(
        F.count("*").alias("quota")
    )
    ranks = F.sequence("first", F.col("first") + F.col("quota") - 1)
    ranges = split_quotas(quotas, shards, seed).repartition("shard", "stream")
    slots = ranges.select(
        "shard", F.col("stream").alias("pass"), F.explode(ranks).alias("rank")
    )
    assigned = keyed.join(slots.hint("merge"), ["pass", "rank"])
    return assigned.select("stream", "block", "epoch", "wanted", "shard")
