"""Near-duplicate detection for embeddings, using LSH collision counting on sorted projections.

Each window contains a fixed fraction of the vectors, so counting over a whole label would be
quadratic. Large labels are therefore first hashed into buckets (``region``) by random hyperplanes,
using as many independent hash tables (``layout``) as the false negative rate requires. Collisions
are counted within each bucket. A bucket that is still large because it contains a cluster of near
duplicates is processed in tiles. Exact duplicates are collapsed to one representative. Tiles return
a match count and a component root per vector, never the matching pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.collision_counting import (
    TRIAL_HYPERPLANES,
    CollisionPlan,
    rescale_vectors,
)
from tillcast.llm.components import connected_components, find_component_roots
from tillcast.llm.workers import prepare_workers
from tillcast.operators.joins import join_lookup
from tillcast.operators.sizing import shuffle_partitions
from tillcast.sources.scratch import materialize

REGION_KEYS = ["space", "layout", "region"]
TILE_RESULT_SCHEMA = "representative long, links long, root long"


def find_embedding_duplicates(
    embeddings: DataFrame,
    plan: CollisionPlan = CollisionPlan(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per id with ``n_links`` (the number of matches), ``component_id`` (the smallest
    id in the component) and ``kept``.

    Two vectors match if they have the same label and dimension and their double-precision cosine
    similarity meets the plan's threshold. Pairs below the threshold never match. If
    ``label_column`` is None, vectors are compared regardless of label.

    A vector has no matches if it is null, empty or all zeros, contains a null or non-finite
    element, or has a null label or id. Rows with the same id count as one vector. Empty input
    produces an empty result, and other columns are ignored.
    """
    prepare_workers(embeddings.sparkSession)
    label = F.col(label_column) if label_column else F.lit(0)
    vectors = _prepare_vectors(
        embeddings, F.col(id_column), F.col(vector_column), label
    )
    distinct_vectors = materialize(
        vectors.where("digest IS NOT NULL")
        .groupBy("digest", "space", "vector")
        .agg(F.min("id").alias("representative"), F.count("*").alias("copies"))
    )

    def count_links(tile: pa.Table) -> pa.Table:
        return _link_tile(plan, tile)

    tile_keys = [*REGION_KEYS, "row_block", "column_block"]
    tiles = _replicate_to_tiles(_with_regions(distinct_vectors, plan), plan.tile_rows)
    partitioned = tiles.repartition(
        shuffle_partitions(embeddings.sparkSession), *tile_keys
    )
    tile_results = materialize(
        partitioned.groupBy(tile_keys).applyInArrow(count_links, TILE_RESULT_SCHEMA)
    )

    roots = connected_components(tile_results.select("representative", "root"))
    link_counts = tile_results.groupBy("representative").agg(
        F.sum("links").alias("links")
    )
    results_by_digest = (
        distinct_vectors.join(link_counts, "representative", "left")
        .join(
            roots.withColumnRenamed("node", "representative"), "representative", "left"
        )
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "representative").alias("root"),
        )
    )
    component_id = F.coalesce("root", "id")
    return join_lookup(
        vectors.select("id", "digest"),
        results_by_digest.where("n_links > 0"),
        ["digest"],
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _prepare_vectors(
    df: DataFrame, vector_id: Column, embedding: Column, label: Column
) -> DataFrame:
    """Return ``id, digest, space, vector`` per id. The last three are null for invalid rows."""
    vector = embedding.cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        vector_id.isNotNull()
        & label.isNotNull()
        & is_finite
        & F.exists(vector, lambda x: x != 0)
    )
    space = F.concat_ws(":", F.size(vector), label.cast("string"))
    digest = F.sha2(F.concat(space, vector.cast("string")), 256)
    content = F.struct(
        digest.alias("digest"), space.alias("space"), vector.alias("vector")
    )
    validated = df.select(
        vector_id.cast("long").alias("id"), F.when(is_valid, content).alias("content")
    )
    return materialize(
        validated.groupBy("id").agg(F.min("content").alias("one")).select("id", "one.*")
    )


def _with_regions(distinct_vectors: DataFrame, plan: CollisionPlan) -> DataFrame:
    space_stats = materialize(_estimate_collision_rates(distinct_vectors, plan))
    with_stats = join_lookup(
        distinct_vectors.drop("digest"), space_stats, ["space"], "inner", stored=True
    )
    schema = f"{with_stats.schema.toNullable().toDDL()}, regions array<long>"
    return materialize(with_stats.mapInArrow(partial(_assign_regions, plan), schema))


def _estimate_collision_rates(
    distinct_vectors: DataFrame, plan: CollisionPlan
) -> DataFrame:
    """Return each space's size (``peers``) and collision rate per hyperplane (``together``)."""
    signatures = distinct_vectors.select("space", "vector").mapInArrow(
        partial(_hash_with_trial_hyperplanes, plan), "space string, sides long"
    )
    bit_means = [
        F.avg(F.bit_get("sides", F.lit(bit))) for bit in range(TRIAL_HYPERPLANES)
    ]
    separation_prob = sum(2 * p * (1 - p) for p in bit_means) / TRIAL_HYPERPLANES
    return signatures.groupBy("space").agg(
        F.count("*").alias("peers"), (1 - separation_prob).alias("together")
    )


def _hash_with_trial_hyperplanes(
    plan: CollisionPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"]).to_numpy()
        for dimension in np.unique(dimensions):
            sub_batch = batch.filter(dimensions == dimension)
            signatures = plan.trial_sides(
                rescale_vectors(_to_matrix(sub_batch["vector"]))
            )
            yield pa.record_batch({"space": sub_batch["space"], "sides": signatures})


def _assign_regions(
    plan: CollisionPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stats = np.column_stack(
            [batch["peers"].to_numpy(), batch["together"].to_numpy()]
        )
        unique_stats, inverse = np.unique(stats, axis=0, return_inverse=True)
        hash_params = np.array(
            [
                (plan.cuts(n, collision_rate), 2 ** plan.cuts(n))
                for n, collision_rate in unique_stats
            ]
        )
        dimensions = pc.list_value_length(batch["vector"]).to_numpy()
        row_params = np.column_stack([dimensions, hash_params[inverse.ravel()]])
        for params in np.unique(row_params, axis=0):
            sub_batch = batch.filter((row_params == params).all(axis=1))
            bucket_ids = plan.regions(
                rescale_vectors(_to_matrix(sub_batch["vector"])), *params[1:].tolist()
            )
            yield sub_batch.append_column(
                "regions", pa.array(list(bucket_ids), pa.list_(pa.int64()))
            )


def _replicate_to_tiles(bucketed_vectors: DataFrame, tile_rows: int) -> DataFrame:
    """Split buckets into blocks and replicate each vector to every block pair with its block."""
    exploded = bucketed_vectors.select(
        "*", F.posexplode("regions").alias("layout", "region")
    )
    block_counts = exploded.groupBy(REGION_KEYS).agg(
        F.ceil(F.count("*") / tile_rows).alias("blocks")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("representative"), num_blocks)
    other_block = F.col("other")
    return (
        join_lookup(exploded, block_counts.where("blocks > 1"), REGION_KEYS)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(
            *REGION_KEYS,
            F.least(block, other_block).alias("row_block"),
            F.greatest(block, other_block).alias("column_block"),
            (block <= other_block).alias("is_query"),
            (block >= other_block).alias("is_point"),
            F.slice("regions", 1, F.col("layout")).alias("earlier_regions"),
            "representative",
            "copies",
            "vector",
        )
    )


def _link_tile(plan: CollisionPlan, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("representative")
    ids = tile["representative"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    query_idx = np.flatnonzero(tile["is_query"].to_numpy())
    point_idx = np.flatnonzero(tile["is_point"].to_numpy())
    vectors = rescale_vectors(_to_matrix(tile["vector"]))

    candidates = (
        plan.collisions(vectors[query_idx], vectors[point_idx]) >= plan.min_collisions
    )
    if np.array_equal(query_idx, point_idx):
        candidates = np.triu(candidates, 1)
    # To avoid double counting, keep a pair only in the first hash table where it shares a bucket.
    for bucket_ids in _to_matrix(tile["earlier_regions"]).T:
        if not candidates.any():
            break
        candidates &= bucket_ids[query_idx, None] != bucket_ids[point_idx]
    i, j = plan.verify(vectors[query_idx], vectors[point_idx], candidates)
    left, right = query_idx[i], point_idx[j]

    link_counts = np.bincount(left, copy_counts[right], len(ids)) + np.bincount(
        right, copy_counts[left], len(ids)
    )
    roots = ids[find_component_roots(len(ids), left, right)]
    result = pa.table(
        {"representative": ids, "links": link_counts.astype(np.int64), "root": roots}
    )
    return result.filter(link_counts > 0)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
