"""Byte-level BPE encoding with a per-worker word cache, so the tokenizer only runs on cache misses.

A space after a non-whitespace character always starts a new pre-token. A text can be split at any such
*boundary* and its parts encoded independently without changing the token ids. A *word* is the span between
two boundaries.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chicane.llm.batches import binary_array, lengths_to_offsets, text_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BOUNDARY = r"(?<=\S)(?= )"
BYTES_PER_BATCH = 1 << 23
# Keeps the cache under a million words, beyond which the lookup hash table takes four times the memory.
CACHE_BYTES = 10_000_000
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_WORDS_PER_CALL = 256


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    space_offsets = np.flatnonzero(data[2:] == 0x20) + 2
    prev_bytes = data[space_offsets - 1]
    is_safe_boundary = (prev_bytes > 0x20) & (
        (prev_bytes < 0x80) | ~np.isin(data[space_offsets - 2], _WIDE_SPACE_BYTES)
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[space_offsets[is_safe_boundary]] = is_word_start[text_offsets] = True
    return np.flatnonzero(is_word_start)


class Encoder:
    """A tokenizer that caches up to about ``cache_bytes`` of words. Texts must be valid UTF-8 or null."""

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = np.empty(0, "<u4")
        self._id_offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        word_indices, text_bounds = self._look_up(texts)
        ids = pa.ListArray.from_arrays(self._id_offsets, self._ids).take(word_indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_bounds].astype(
            np.int64
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        word_indices, text_bounds = self._look_up(texts)
        return np.diff(
            lengths_to_offsets(np.diff(self._id_offsets)[word_indices])[text_bounds]
        )

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache any new words, then return each word's cache index and the offsets that delimit each text's words."""
        data, text_offsets = text_buffer(texts)
        if not len(data):
            return np.empty(0, np.int32), text_offsets
        self._trim()
        word_offsets = _word_offsets(data, text_offsets)
        dict_encoded = (
            pa.chunked_array([self._words, binary_array(data, word_offsets)])
            .dictionary_encode()
            .chunks[-1]
        )
        pa.default_memory_pool().release_unused()
        self._learn(dict_encoded.dictionary[len(self._words) :])
        self._words = dict_encoded.dictionary
        return dict_encoded.indices.to_numpy(), np.searchsorted(
            word_offsets, text_offsets
        )

    def _learn(self, words: pa.Array) -> None:
        encodings = (
            self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0]
            for batch in batched(
                words.cast(pa.large_string()).to_numpy(zero_copy_only=False),
                _WORDS_PER_CALL,
            )
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        # Tokens cover the words byte for byte, so cumulative token lengths show where each word's ids end.
        end_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), text_buffer(words)[1][1:]
        )
        self._id_offsets = np.concatenate(
            [self._id_offsets, len(self._ids) + end_offsets]
        )
        self._ids = np.concatenate([self._ids, ids])

    def _trim(self) -> None:
        """Evict the newest words when the cache is full, since frequent words tend to be cached first."""
        offsets = text_buffer(self._words)[1]
        if offsets[-1] > self._cache_bytes:
            num_retained = (
                np.searchsorted(offsets, self._cache_bytes * 7 // 8, "right") - 1
            )
            self._words, self._id_offsets = (
                self._words[:num_retained],
                self._id_offsets[: num_retained + 1],
            )
            self._ids = self._ids[: self._id_offsets[-1]]


def _splits_at_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )


def distribute_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a ``tokenizers`` file and return a function that tasks call to get their encoder.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory. A worker keeps its copy
    of a broadcast between tasks, so the encoder and its word cache are reused.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = Path(path).read_text(encoding="utf-8")
    if not _splits_at_boundaries(json.loads(definition)):
        raise ValueError(
            f"{path} is not a plain byte-level tokenizer, so its words cannot be encoded one by one"
        )
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder
