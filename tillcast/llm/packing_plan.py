"""Plan sequence packing with non-negative least squares (Krell et al., 2021).

Planning uses only the length histogram, so its cost depends on the window size and not on the
amount of data:

1. Round lengths up into at most ``MAX_LENGTH_BUCKETS`` buckets, and enumerate every combination of
   up to ``depth`` buckets that fills the window exactly.
2. Solve non-negative least squares for the repeat counts that best match the histogram.
3. Round the repeat counts and fill the slots with actual lengths.
4. Pack the remaining chunks with best-fit decreasing.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

MAX_LENGTH_BUCKETS = 256


@dataclass(frozen=True)
class Pattern:
    """A layout for ``repeats`` sequences that each hold one chunk per entry of ``lengths``."""

    lengths: tuple[int, ...]
    repeats: int


def plan_packing(
    histogram: Mapping[int, int], window: int, depth: int = 3
) -> list[Pattern]:
    """Return patterns that exactly cover the per-length chunk counts in ``histogram``."""
    if not all(0 < length <= window for length in histogram):
        raise ValueError(f"Pieces must have 1 to {window} tokens")
    width = math.ceil(window / MAX_LENGTH_BUCKETS)
    num_buckets = window // width
    remaining = Counter(histogram)
    buckets = [
        range(bucket * width, (bucket - 1) * width, -1)
        for bucket in range(num_buckets + 1)
    ]

    combinations = list(integer_partitions(num_buckets, depth))
    usage = np.zeros((num_buckets + 1, len(combinations)))
    for column, combination in enumerate(combinations):
        np.add.at(usage[:, column], list(combination), 1)
    counts = np.array(
        [sum(remaining[length] for length in lengths) for lengths in buckets], float
    )
    # Weight residuals by length: a surplus or missing chunk costs in proportion to its size.
    weights = np.arange(num_buckets + 1) / num_buckets
    repeats = np.rint(
        nonnegative_least_squares(usage * weights[:, None], counts * weights)
    )

    patterns = []
    for column in np.flatnonzero(repeats):
        slots = [buckets[bucket] for bucket in combinations[column]]
        patterns += _fill_slots(slots, int(repeats[column]), remaining)
    return _add_by_best_fit(patterns, +remaining, window)


def integer_partitions(
    total: int, max_parts: int, min_part: int = 1
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of ``total`` into at most ``max_parts`` non-decreasing parts."""
    yield (total,)
    if max_parts > 1:
        for first in range(min_part, total // 2 + 1):
            for rest in integer_partitions(total - first, max_parts - 1, first):
                yield (first, *rest)


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Run the Lawson-Hanson active-set method. Its sparse solution keeps rounding error small."""
    solution = np.zeros(matrix.shape[1])
    support = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * max(target.max(initial=0), 1)
    for _ in range(20 * len(target)):
        neg_gradient = np.where(
            support, 0, (target - matrix[:, support] @ solution[support]) @ matrix
        )
        if neg_gradient.max() <= tolerance:
            break
        support[neg_gradient.argmax()] = True
        while support.any():
            columns = matrix[:, support]
            current = solution[support]
            optimum = np.linalg.solve(
                columns.T @ columns + 1e-12 * np.eye(support.sum()), target @ columns
            )
            if (optimum > 0).all():
                solution[support] = optimum
                break
            # Step towards the unconstrained optimum until a coefficient reaches zero.
            max_steps = np.where(
                optimum <= 0, current / np.maximum(current - optimum, 1e-100), np.inf
            )
            step = max_steps.min()
            solution[support] = np.where(
                max_steps > step, current + step * (optimum - current), 0
            )
            support &= solution > 0
    return solution


def _fill_slots(slots: list[range], repeats: int, remaining: Counter) -> list[Pattern]:
    """Fill each slot from ``remaining``, longest first, leaving it empty once its lengths run out."""
    patterns = [Pattern((), repeats)]
    for lengths in reversed(slots):
        extended = []
        for pattern in patterns:
            unfilled = pattern.repeats
            for length in lengths:
                if count := min(unfilled, remaining[length]):
                    extended.append(Pattern((*pattern.lengths, length), count))
                    remaining[length] -= count
                    unfilled -= count
            if unfilled:
                extended.append(Pattern(pattern.lengths, unfilled))
        patterns = extended
    return [pattern for pattern in patterns if pattern.lengths]


def _add_by_best_fit(
    patterns: list[Pattern], remaining: Counter, window: int
) -> list[Pattern]:
    """Pack the remaining chunks with best-fit decreasing, batched by pattern and length."""
    by_capacity = sorted(
        (window - sum(p.lengths), p.lengths, p.repeats) for p in patterns
    )
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            index = bisect_left(by_capacity, (length,))
            is_new = index == len(by_capacity)
            capacity, lengths, repeats = (
                (window, (), count) if is_new else by_capacity.pop(index)
            )
            per_sequence = min(capacity // length, count)
            filled = min(repeats, count // per_sequence)
            insort(
                by_capacity,
                (
                    capacity - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    filled,
                ),
            )
            if filled < repeats and not is_new:
                insort(by_capacity, (capacity, lengths, repeats - filled))
            count -= per_sequence * filled
    return [Pattern(lengths, repeats) for _, lengths, repeats in by_capacity]
