"""Exact quota allocation across shards by recursive hypergeometric sampling.

The result has the same distribution as a full shuffle. Each tree node holds a range of shards and
the number of blocks each source contributes to that range. The left child gets a multivariate
hypergeometric sample of those blocks, and the right child gets the remainder (Sanders et al.,
2018). Nodes are stored as rows, and each tree level is one SQL projection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.expressions import let, uniform, integer_divide

# Tail cutoff: outcomes more than REACH * (stddev + 1) from the mean are too unlikely to be selected
# by a 52-bit uniform random number.
REACH = 10

# Repartition the nodes each time their count grows by a factor of 2**8.
LEVELS_PER_SHUFFLE = 8


def hypergeometric_quantile(
    population: Column, successes: Column, draws: Column, probability: Column
) -> Column:
    """Return the ``probability`` quantile of the success count in ``draws`` without replacement."""
    success_rate = successes / F.greatest(population, F.lit(1))
    mean = draws * success_rate
    max_deviation = REACH * (F.sqrt(mean * (1 - success_rate)) + 1)
    low = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - max_deviation)
    )
    high = F.least(draws, successes, F.ceil(mean + max_deviation))

    def scan_cdf(threshold: Column) -> Column:
        """Accumulate the unnormalized CDF and count outcomes where it is below ``threshold``."""

        def accumulate(acc: Column, k: Column) -> Column:
            mass = acc["mass"] + acc["odds"]
            pmf_ratio = (
                (successes - k)
                / (k + 1)
                * (draws - k)
                / (population - successes - draws + k + 1)
            )
            n_below = acc["below"] + (mass < threshold).cast("int")
            return _named_struct(odds=acc["odds"] * pmf_ratio, mass=mass, below=n_below)

        initial = _named_struct(odds=F.lit(1.0), mass=F.lit(0.0), below=F.lit(0))
        return F.aggregate(F.sequence(low, high), initial, accumulate)

    return low + let(probability * scan_cdf(F.lit(0.0))["mass"], scan_cdf)["below"]


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Distribute each ``stream``'s ``quota`` of blocks across the shards.

    Returns ``shard, stream, first, quota``: the shard is allocated ``quota`` of the stream's
    blocks, starting at index ``first``. These ranges cover each stream exactly once, and shard
    totals differ by at most one block.
    """
    allocation = _named_struct(
        stream=F.col("stream"), first=F.lit(0).cast("long"), quota=F.col("quota")
    )
    nodes = quotas.agg(F.sort_array(F.collect_list(allocation)).alias("shares")).select(
        F.lit(0).alias("shard"), F.lit(n_shards).alias("width"), "shares"
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition("shard")
    return nodes.select("shard", F.inline("shares")).where("quota > 0")


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    shard = F.col("shard")
    width = F.col("width")
    shares = F.col("shares")
    left_width = F.shiftright(width, 1)
    total_blocks = F.aggregate(
        shares["quota"], F.lit(0).cast("long"), lambda acc, n: acc + n
    )

    def sample_stream(acc: Column, share: Column) -> Column:
        probability = uniform(F.lit(seed), shard, width, share["stream"])
        return let(
            hypergeometric_quantile(
                acc["blocks"], share["quota"], acc["wanted"], probability
            ),
            lambda count: _named_struct(
                blocks=acc["blocks"] - share["quota"],
                wanted=acc["wanted"] - count,
                counts=F.array_append(acc["counts"], count),
            ),
        )

    def build_children(counts: Column) -> Column:
        left = F.zip_with(shares, counts, lambda share, n: share.withField("quota", n))
        right = F.zip_with(
            shares,
            counts,
            lambda share, n: _named_struct(
                stream=share["stream"],
                first=share["first"] + n,
                quota=share["quota"] - n,
            ),
        )
        return F.array(
            _named_struct(shard=shard, width=left_width, shares=left),
            _named_struct(
                shard=shard + left_width, width=width - left_width, shares=right
            ),
        )

    initial = _named_struct(
        blocks=total_blocks,
        wanted=integer_divide(total_blocks * left_width, width),
        counts=F.array().cast("array<bigint>"),
    )
    left_counts = F.aggregate(shares, initial, sample_stream)["counts"]
    return nodes.select(F.inline_outer(let(left_counts, build_children))).where(
        "width > 0"
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
