"""Character n-gram extraction and interpolated Kneser-Ney models (Chen and Goodman, 1999)."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tillcast.llm.workers import splitmix64_mix

SPACE = ord(" ")

# Odd multiplier for the 64-bit polynomial hash of a character window.
HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

# Number of characters in the uniform base distribution.
ALPHABET_SIZE = 2**12

# Clip the discount, since the counts-of-counts estimate is unreliable with few rare n-grams.
DISCOUNT_RANGE = (0.5, 0.95)


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point tables: lowercase (a space unless a letter or mark) and a letter mask."""
    normalized = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    # Only the first four Unicode planes contain letters.
    for character in map(chr, range(4 * 2**16)):
        if (category := unicodedata.category(character)[0]) in "LM":
            normalized[ord(character)] = ord(character.lower()[0])
            is_letter[ord(character)] = category == "L"
    return normalized, is_letter


@dataclass(frozen=True)
class TextGrams:
    """Dictionary-encoded n-grams for a batch of texts, one ending at each character.

    Texts are normalized to lowercase alphabetic words, each followed by one space. ``distinct`` has
    a row of code points per n-gram, ``codes`` has an index into it per occurrence, and ``bounds``
    has each text's offsets into ``codes``.
    """

    distinct: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "TextGrams":
        strings = [f"{text or ''} " for text in texts.to_numpy(zero_copy_only=False)]
        code_points = np.frombuffer(" ".join(["", *strings]).encode("utf-32-le"), "<u4")
        characters = _build_character_tables()[0][code_points]
        starts = np.cumsum([0, *(len(string) + 1 for string in strings)])
        keep_mask = characters != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        bounds = np.append(
            0, np.cumsum(np.add.reduceat(keep_mask, starts[:-1], dtype=np.int64))
        )

        # Left-pad each text with spaces so that its first n-grams do not span the previous text.
        pad_width = order - 1
        padded = np.insert(
            characters[keep_mask], np.repeat(bounds[:-1], pad_width), SPACE
        )
        num_windows = len(padded) - pad_width
        hashes = np.zeros(num_windows, np.uint64)
        for offset in range(order):
            hashes += padded[offset : offset + num_windows]
            hashes *= HASH_MULTIPLIER
        encoded = pa.array(hashes).dictionary_encode()
        codes = encoded.indices.to_numpy()
        ngram_starts = np.empty(len(encoded.dictionary), np.int64)
        ngram_starts[codes] = np.arange(num_windows)
        pad_indices = (bounds[1:-1] + pad_width * np.arange(len(texts) - 1))[
            :, None
        ] + np.arange(pad_width)
        distinct = padded[ngram_starts[:, None] + np.arange(order)]
        return cls(distinct, np.delete(codes, pad_indices.ravel()), bounds)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-n-gram ``values`` over each text."""
        sums = np.zeros(len(self.bounds) - 1)
        non_empty = np.diff(self.bounds) > 0
        sums[non_empty] = np.add.reduceat(
            values.take(self.codes), self.bounds[:-1][non_empty]
        )
        return sums

    def has_letter(self) -> np.ndarray:
        return self.totals(_build_character_tables()[1][self.distinct[:, -1]]) > 0


def hash_ngram_suffixes(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the hashes of the last 0, 1, 2, ... characters of each row."""
    hashes = [np.zeros(len(ngrams), np.uint64)]
    for characters in ngrams.T[::-1]:
        hashes.append(splitmix64_mix(hashes[-1] + characters))
    return hashes


@dataclass(frozen=True)
class HashArray:
    """A numeric lookup table that uses binary search over sorted 64-bit keys."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, query_keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, query_keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == query_keys, self.values[indices], default)


@dataclass(frozen=True)
class KneserNey:
    """An interpolated Kneser-Ney model with two lookup tables per order, starting at 1.

    ``shares`` holds each n-gram's discounted probability given its context, and ``passed_on`` holds
    each context's backoff weight.
    """

    shares: list[HashArray]
    passed_on: list[HashArray]

    @classmethod
    def fit(
        cls, ngrams: np.ndarray, counts: np.ndarray, coverage: float = 1.0
    ) -> "KneserNey":
        """Fit on distinct highest-order n-grams; lower orders use continuation counts.

        If rare n-grams were pruned, ``coverage`` is the fraction of occurrences retained. The
        pruned mass goes to the backoff weights; otherwise the model would be overconfident.
        """
        discounted_probs, backoff_weights = [], []
        while ngrams.shape[1]:
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = np.clip(n1 / max(n1 + 2 * n2, 1), *DISCOUNT_RANGE)
            *_, suffix_keys, keys = hash_ngram_suffixes(ngrams)
            contexts, context_ids = np.unique(
                hash_ngram_suffixes(ngrams[:, :-1])[-1], return_inverse=True
            )
            context_totals = np.bincount(context_ids, counts)
            sort_order = np.argsort(keys)
            probs = coverage * (counts - discount) / context_totals[context_ids]
            backoff_mass = discount * np.bincount(context_ids) / context_totals
            discounted_probs.insert(0, HashArray(keys[sort_order], probs[sort_order]))
            backoff_weights.insert(
                0, HashArray(contexts, 1 - coverage + coverage * backoff_mass)
            )
            _, first_indices, counts = np.unique(
                suffix_keys, return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]
        return cls(discounted_probs, backoff_weights)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each row's last character given the preceding ones."""
        probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        hashes = hash_ngram_suffixes(ngrams)[1:], hash_ngram_suffixes(ngrams[:, :-1])
        for discounted, backoff, keys, contexts in zip(
            self.shares, self.passed_on, *hashes
        ):
            probs = discounted.get(keys, 0.0) + backoff.get(contexts, 1.0) * probs
        return probs
