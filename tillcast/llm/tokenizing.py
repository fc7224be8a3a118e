"""Batch encoding of texts into token ids using a ``tokenizers`` file."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillcast.llm.workers import prepare_workers, text_slices, utf8_bytes
from tillcast.sources import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TEXT_BYTES_AT_ONCE = 2**22

# Limits on each worker's word cache and on the encodings held in memory at once.
MEMORY_BYTES = 2**25
BYTES_PER_CALL = 2**18
WORDS_PER_STRING = 256

# Byte lookup tables: ASCII whitespace, and UTF-8 lead bytes that never start whitespace.
IS_SPACE = np.isin(range(256), [*range(0x09, 0x0E), 0x20])
BEGINS_VISIBLE = np.isin(
    range(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


class TextEncoder:
    """Encodes texts without adding special tokens; any in the input are treated as plain text.

    A byte-level BPE tokenizer always splits at the last whitespace before a word, so texts are
    split there and each distinct word is encoded only once. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.token_bytes = _bytes_per_token(json.loads(definition))
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the text offsets."""
        content, byte_offsets = utf8_bytes(texts)
        if self.token_bytes is None:
            encoded = self._encode_each(_to_string_array(content, byte_offsets))
            offsets = encoded.offsets.to_numpy()
        else:
            is_boundary = _word_start_mask(content, byte_offsets)
            is_boundary[byte_offsets] = True
            word_offsets = np.flatnonzero(is_boundary)
            words = _to_string_array(content, word_offsets).dictionary_encode()
            encoded = self._look_up(words.dictionary).take(words.indices)
            offsets = encoded.offsets.to_numpy()[
                np.searchsorted(word_offsets, byte_offsets)
            ]
        ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self.words.nbytes + self.ids.nbytes > MEMORY_BYTES:
            # Evict the newer half of the cache: the words seen first tend to be the most frequent.
            self.words, self.ids = (
                self.words[: len(self.ids) // 2],
                self.ids[: len(self.ids) // 2],
            )
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(is_new := cache_indices < 0)
        cache_indices[is_new] = len(self.words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self.ids, self._encode_words(new_words)])
        self.words, self.ids = pa.concat_arrays([self.words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids per word by byte offset."""
        content, word_offsets = utf8_bytes(words)
        is_chunk_start = ~_word_start_mask(content, word_offsets)[word_offsets]
        is_chunk_start[::WORDS_PER_STRING] = True
        ids = self._encode_each(
            _to_string_array(content, word_offsets[is_chunk_start])
        ).flatten()
        cumulative_bytes = np.append(0, np.cumsum(self.token_bytes[ids.to_numpy()]))
        return pa.ListArray.from_arrays(
            np.searchsorted(cumulative_bytes, word_offsets), ids
        )

    def _encode_each(self, strings: pa.Array) -> pa.Array:
        chunks = [self.ids[:0]]
        for row_slice in text_slices(strings, BYTES_PER_CALL):
            encodings = self.tokenizer.encode_batch_fast(
                strings[row_slice].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self.ids.type)
            )
        return pa.concat_arrays(chunks)


def _word_start_mask(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag whitespace that precedes a visible character in the same text.

    The mask has one entry per byte, plus one for the end offset.
    """
    candidates = np.flatnonzero(content[:-1] <= 0x20)
    mask = np.zeros(len(content) + 1, bool)
    mask[candidates] = (
        IS_SPACE[content[candidates]] & BEGINS_VISIBLE[content[candidates + 1]]
    )
    mask[offsets - 1] = False
    return mask


def _to_string_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def _bytes_per_token(definition: dict) -> np.ndarray | None:
    """Return token byte lengths by id, or None if the tokenizer is not plain byte-level BPE.

    Byte-level BPE tokens have one character per byte.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    is_plain_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not any(
            map(
                model.get,
                ["continuing_subword_prefix", "end_of_word_suffix", "dropout"],
            )
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
    )
    if not is_plain_bpe:
        return None
    sizes = np.zeros(max(model["vocab"].values()) + 1, np.int64)
    sizes[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return sizes


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file (a few megabytes), read from TOKENIZER_DIR by default."""
    prepare_workers(spark)
    if path is None:
        path = (
            f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
        )
    return spark.sparkContext.broadcast(files.read_text(spark, path))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return this worker's cached encoder, single-threaded by default since a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
