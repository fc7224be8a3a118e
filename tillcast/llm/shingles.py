"""Vectorized word shingling that converts a batch of texts to sets of 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillcast.llm.workers import run_starts, splitmix64_mix


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as parallel arrays of row indices and hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces a single shingle of all its words; null and blank texts produce none.
    """
    word_rows, word_hashes = _hash_words(texts)
    word_counts = np.bincount(word_rows, minlength=len(texts))

    # Zero-pad each text so windows never cross text boundaries and short texts fill one window.
    padded_indices = np.arange(len(word_hashes)) + (width - 1) * word_rows
    padded = np.zeros(len(word_hashes) + (width - 1) * len(texts), np.uint64)
    padded[padded_indices] = word_hashes
    word_offsets = (
        np.arange(len(word_hashes)) - (np.cumsum(word_counts) - word_counts)[word_rows]
    )
    is_shingle_start = word_offsets <= np.maximum(word_counts - width, 0)[word_rows]
    rows = word_rows[is_shingle_start]
    starts = padded_indices[is_shingle_start]

    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = splitmix64_mix(hashes + padded[offset:][starts])
    for row_hashes in np.split(hashes, run_starts(rows)[1:]):
        row_hashes.sort()
    distinct_indices = run_starts(rows, hashes)
    return rows[distinct_indices], hashes[distinct_indices]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return pc.list_parent_indices(tokens).to_numpy()[is_word], hashes[codes[is_word]]
