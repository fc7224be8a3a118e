"""An exact Jaccard self-join on word shingles that returns groups of near duplicates.

``fragments`` counts the shingles for each distinct posting list (the ``circle`` column), i.e. each
set of documents that share a shingle. This module sums those counts per document pair, for only
the pairs that can change the connected components:

* The rarest posting list common to a matching pair must occur early in both overlap profiles
  (prefix filter), with enough shingles after it (positional filter; Xiao et al., 2008).
* Each posting list's members are first compared with a representative document, the leader. This
  connects a large cluster of near duplicates with one comparison per member.
* All remaining pairs that span two components are then compared in a tiled join. A pair is
  skipped only if it cannot match or is already connected, so the groups are exact.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components
from tillcast.llm.expressions import unique_column_names
from tillcast.llm.fragments import FragmentSizes, build_overlap_profiles
from tillcast.operators.joins import join_lookup
from tillcast.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityThreshold:
    """An inclusive Jaccard threshold. Comparisons use integer arithmetic, so exact ties match."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "Need 0 < threshold <= 1 and shingles of at least one word"
            )

    def reached(self, overlap: Column, union: Column) -> Column:
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return overlap * ratio.denominator >= union * ratio.numerator

    def could_link(self, a: Column, b: Column) -> Column:
        """Check whether two members can match, assuming this is their first common posting list."""
        max_overlap = F.least(a["remaining"], b["remaining"])
        return self.reached(max_overlap, a["size"] + b["size"] - max_overlap)


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityThreshold = SimilarityThreshold(),
    *,
    sizes: FragmentSizes = FragmentSizes(),
    tile_rows: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per id with ``n_shingles`` and ``component_id``, its component's smallest id.

    Shingles are compared by 64-bit hashes. A text that is null or has no words has an empty shingle
    set and never matches; neither does a null id. Rows with the same id are treated as copies of
    one document. Empty input gives an empty result, and other columns are ignored.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).cast("string").alias("text"),
    )
    set_sizes, overlaps = build_overlap_profiles(texts, similarity.shingle_words, sizes)
    has_min_overlap = similarity.reached(F.col("remaining")[0], F.col("size"))
    profiles = materialize(overlaps.join(set_sizes, "id").where(has_min_overlap))
    members = _prefix_filter_memberships(profiles, similarity)

    roots = connected_components(
        _verify_candidate_pairs(
            _leader_pairs(members, similarity), profiles, similarity
        )
    )
    pairs = _pairs_across_groups(members, roots, similarity, tile_rows)
    cross_group_edges = materialize(
        _verify_candidate_pairs(pairs, profiles, similarity)
    )
    if not cross_group_edges.isEmpty():
        roots = connected_components(roots.union(cross_group_edges))

    return set_sizes.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityThreshold = SimilarityThreshold(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each group, with all its columns."""
    groups = find_near_duplicate_groups(
        documents, similarity, id_column=id_column, text_column=text_column
    )
    duplicate_id_column, hash_column = unique_column_names(
        documents, "surplus", "text_hash"
    )
    duplicates = groups.where(F.col(id_column) != F.col("component_id"))
    duplicates = duplicates.select(F.col(id_column).alias(duplicate_id_column))
    canonical = documents.join(
        duplicates, F.col(id_column) == F.col(duplicate_id_column), "anti"
    )
    hashed = canonical.withColumn(hash_column, F.xxhash64(text_column))
    return hashed.dropDuplicates([id_column, hash_column]).drop(hash_column)


def _prefix_filter_memberships(
    profiles: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Return ``circle, id, size, remaining`` for the memberships that pass the prefix filter."""
    prefix = F.filter(
        F.arrays_zip("circles", "remaining"),
        lambda entry: similarity.reached(entry["remaining"], F.col("size")),
    )
    return profiles.select("id", "size", F.inline(prefix).alias("circle", "remaining"))


def _leader_pairs(members: DataFrame, similarity: SimilarityThreshold) -> DataFrame:
    """Pair each posting list's members with its leader, the one with the fewest rarer shingles."""
    rarer_count = (F.col("size") - F.col("remaining")).alias("rarer")
    member = F.struct(rarer_count, "id", "size", "remaining")
    leaders = members.groupBy("circle").agg(
        F.min(member).alias("leader"), F.count("*").alias("n")
    )
    with_leader = join_lookup(
        members, leaders.where("n > 1").drop("n"), ["circle"], "inner"
    )
    pairs = with_leader.where(similarity.could_link(member, F.col("leader")))
    return pairs.select(F.col("leader.id").alias("a"), F.col("id").alias("b")).where(
        "a != b"
    )


def _pairs_across_groups(
    members: DataFrame,
    roots: DataFrame,
    similarity: SimilarityThreshold,
    tile_rows: int,
) -> DataFrame:
    """Return all candidate pairs that share a posting list but belong to different components.

    At least one document of each pair is outside the posting list's largest component. Only those
    documents form the left side of the tiled join, so no pair within that component is generated.
    """
    with_root = members.join(roots.withColumnRenamed("node", "id"), "id", "left")
    with_root = materialize(with_root.withColumn("root", F.coalesce("root", "id")))
    groups = with_root.groupBy("circle", "root").agg(
        F.count("*").alias("n"), F.min("size").alias("s")
    )
    tile_grids = groups.groupBy("circle").agg(
        F.max(F.struct("n", "root"))["root"].alias("largest"),
        F.min("s").alias("least_size"),
        F.ceil(F.sum("n") / tile_rows).alias("columns"),
        F.ceil((F.sum("n") - F.max("n")) / tile_rows).alias("rows"),
    )
    remaining = F.col("remaining")
    can_match = similarity.reached(
        remaining, F.col("size") + F.col("least_size") - remaining
    )
    candidates = join_lookup(
        with_root, tile_grids.where("rows > 0"), ["circle"], "inner"
    ).where(can_match)
    candidates = materialize(candidates)

    def assign_tiles(
        df: DataFrame, alias: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return df.select(
            "circle",
            F.pmod(F.xxhash64("id"), F.col(hash_axis)).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)).alias(
                replicate_axis
            ),
            F.struct("id", "root", "size", "remaining").alias(alias),
        )

    left = assign_tiles(candidates.where("root != largest"), "x", "rows", "columns")
    x, y = F.col("x"), F.col("y")
    joined = left.join(
        assign_tiles(candidates, "y", "columns", "rows"), ["circle", "rows", "columns"]
    )
    pairs = joined.where((x["root"] != y["root"]) & similarity.could_link(x, y))
    return pairs.select(
        F.least(x.id, y.id).alias("a"), F.greatest(x.id, y.id).alias("b")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, profiles: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Return the pairs ``a, b`` whose total overlap across posting lists meets the threshold.

    A large cluster's leader is paired with every member, so both joins are salted to handle skew.
    """

    def select_profiles(side: str) -> DataFrame:
        counts = F.map_from_arrays("circles", "counts").alias("counts")
        return profiles.select(
            F.col("id").alias(side), F.struct("size", counts).alias(f"of_{side}")
        )

    common = F.map_zip_with(
        "of_a.counts", "of_b.counts", lambda _, x, y: F.when(y > 0, x)
    )
    overlap = F.aggregate(
        F.array_compact(F.map_values(common)), F.lit(0).cast("long"), F.try_add
    )
    joined = candidates = materialize(pairs.distinct())
    for side in ("a", "b"):
        joined = join_lookup(
            joined, select_profiles(side), [side], "inner", stored=True, base=candidates
        )
    overlaps = joined.select(
        "a",
        "b",
        (F.col("of_a.size") + F.col("of_b.size")).alias("sizes"),
        F.explode(F.array(overlap)).alias("overlap"),
    )
    is_match = similarity.reached(F.col("overlap"), F.col("sizes") - F.col("overlap"))
    return overlaps.where(is_match).select("a", "b")
