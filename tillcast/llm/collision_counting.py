"""Query-aware LSH collision counting (Huang et al., 2015) within one tile of vectors.

For unit vectors at distance r, the difference between their Gaussian projections is normally
distributed with standard deviation r. Two vectors collide on a projection if one lies in the window
centred on the other. The collision count over independent projections is binomial, which gives a
minimum count that similar pairs reach with high probability.
"""

import math
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np

from tillcast.llm.workers import splitmix64_mix

# Window half-width, in standard deviations for a pair exactly at the similarity threshold.
WINDOW_DEVIATIONS = 2.0

# Floating-point tolerance, so the window is non-empty even at a threshold of 1.
WINDOW_SLACK = 1e-9

# The bucket id uses one bit per hyperplane.
MAX_HYPERPLANES = 40

# Number of hyperplanes used to estimate how dispersed a group's vectors are.
TRIAL_HYPERPLANES = 24


@dataclass(frozen=True)
class CollisionPlan:
    """LSH parameters that limit the false negative rate at cosine ``threshold`` to ``miss_rate``.

    The rate is lower for more similar pairs. The error budget is split evenly between collision
    counting and the partitioning of large groups into buckets. In method and field names, a
    *region* is an LSH bucket, a *layout* is a hash table and a *cut* is a random hyperplane.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-6
    projections: int = 48
    region_rows: int = 512
    tile_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "Need 0 < threshold <= 1, 0 < miss_rate < 1 and 1 to 255 projections"
            )

    @property
    def half_width(self) -> float:
        return WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold) + WINDOW_SLACK

    @cached_property
    def min_collisions(self) -> int:
        p = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
        trials = self.projections
        pmf = [
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials)
        ]
        return int(np.searchsorted(np.cumsum(pmf), self.miss_rate / 2, side="right"))

    def cuts(self, group_size: int, collision_rate: float = 0.5) -> int:
        """Choose the number of hyperplanes per hash table for a group.

        ``collision_rate`` is the fraction of pairs on the same side of a random hyperplane. Each
        hyperplane halves a uniformly distributed group. Vectors in a narrow cone get more
        hyperplanes, as long as the smaller buckets save more work than the extra hash tables add.
        """
        num_buckets = group_size / self.region_rows
        min_hyperplanes = min(
            max(0, math.ceil(math.log2(num_buckets))), MAX_HYPERPLANES
        )
        candidates = [
            k
            for k in range(min_hyperplanes + 1, MAX_HYPERPLANES + 1)
            if num_buckets * collision_rate**k >= 1
        ]
        return min(
            [min_hyperplanes, *candidates],
            key=lambda k: self.layouts(k) * (1 + num_buckets * collision_rate**k),
        )

    def trial_sides(self, vectors: np.ndarray) -> np.ndarray:
        """Hash each vector to one sign bit per trial hyperplane, independent of all hash tables."""
        sign_bits = (
            vectors
            @ _random_directions(vectors.shape[1], TRIAL_HYPERPLANES, self.seed, 2)
            > 0
        )
        return sign_bits @ (1 << np.arange(TRIAL_HYPERPLANES))

    def layouts(self, num_hyperplanes: int) -> int:
        """Return the number of independent hash tables needed to meet the false negative budget."""
        separation_prob = (
            1 - (1 - math.acos(self.threshold) / math.pi) ** num_hyperplanes
        )
        return (
            math.ceil(math.log(self.miss_rate / 2, separation_prob))
            if separation_prob
            else 1
        )

    def regions(
        self,
        vectors: np.ndarray,
        num_hyperplanes: int,
        max_buckets: int = 2**MAX_HYPERPLANES,
    ) -> np.ndarray:
        """Return the bucket id of each vector (rows) in each hash table (columns).

        An id has one sign bit per hyperplane. If that allows more than ``max_buckets`` buckets,
        they are merged by rehashing, which avoids tiny tiles without separating any pair.
        """
        num_tables = self.layouts(num_hyperplanes)
        sign_bits = (
            vectors
            @ _random_directions(
                vectors.shape[1], num_tables * num_hyperplanes, self.seed, 1
            )
            > 0
        )
        bucket_ids = sign_bits.reshape(len(vectors), num_tables, num_hyperplanes) @ (
            1 << np.arange(num_hyperplanes)
        )
        return (
            bucket_ids
            if 2**num_hyperplanes <= max_buckets
            else splitmix64_mix(bucket_ids).view(np.int64) % max_buckets
        )

    def collisions(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Count the projections on which each query (rows) collides with each point (columns)."""
        directions = _random_directions(points.shape[1], self.projections, self.seed, 0)
        counts = np.zeros((len(queries), len(points)), np.uint8)
        rank_dtype = np.min_scalar_type(2 * len(points))
        ranks = np.empty(len(points), rank_dtype)
        for query_proj, point_proj in zip(
            (_normalize(queries) @ directions).T, (_normalize(points) @ directions).T
        ):
            order = np.argsort(point_proj)
            ranks[order] = np.arange(len(points))
            start = np.searchsorted(
                point_proj[order], query_proj - self.half_width, "left"
            )
            end = np.searchsorted(
                point_proj[order], query_proj + self.half_width, "right"
            )
            # Unsigned subtraction wraps ranks before the window to offsets above any window length.
            offsets = ranks - start.astype(rank_dtype)[:, None]
            counts += (offsets < (end - start).astype(rank_dtype)[:, None]).view(
                np.uint8
            )
        return counts

    def verify(
        self, queries: np.ndarray, points: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of candidate pairs whose exact cosine similarity meets the threshold."""
        rows = np.flatnonzero(candidates.any(1))
        columns = np.flatnonzero(candidates.any(0))
        a, b = queries[rows], points[columns]
        similarities = a @ b.T / np.sqrt(np.outer((a * a).sum(1), (b * b).sum(1)))
        i, j = np.nonzero(
            candidates[np.ix_(rows, columns)] & (similarities >= self.threshold)
        )
        return rows[i], columns[j]


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by an exact power of two to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=8)
def _random_directions(dimensions: int, count: int, *seed: int) -> np.ndarray:
    """Draw Gaussian directions, identical across tasks. A larger ``count`` only appends more."""
    return np.random.default_rng(seed).standard_normal((count, dimensions)).T
