"""Minimizer sampling: select the suffixes that a sparse suffix array needs to find every long match.

A *window* is any ``length`` consecutive bytes of one document. Its *anchor* (minimizer) is the position in it whose
next ``PREFIX_BYTES`` bytes have the lowest hash. Identical windows have the same anchor offset, so the suffixes at
anchors detect every repeated window, although only about two positions per ``length`` are anchors (Grabowski and
Raniszewski, "Sampling the Suffix Array with Minimizers", 2015).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.llm.batches import (
    binary_array,
    lengths_to_offsets,
    iter_text_chunks,
    text_buffer,
)
from chicane.llm.joins import KEY_TYPE, document_key

PREFIX_BYTES = 32
LOCATION_FIELDS = f"key {KEY_TYPE}, start long, windows long, lead long, periods long"
_WINDOW_BATCH_SIZE = 1 << 16
_BYTES_PER_BATCH = 1 << 22
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _find_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor of every window in ``data``, breaking ties by leftmost position."""
    hashes = ~np.ndarray(len(data) - 7, "<u8", data, strides=1) * _HASH_MULTIPLIERS[0]
    hashes ^= hashes >> 29
    for width, multiplier in zip((8, 16), _HASH_MULTIPLIERS[1:]):
        hashes = hashes[:-width] * multiplier + hashes[width:]
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    num_candidates = length - PREFIX_BYTES + 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    return minimizers.astype(np.uint32)


def _repeats_previous(
    data: np.ndarray,
    length: int,
    starts: np.ndarray,
    run_lengths: np.ndarray,
    leads: np.ndarray,
):
    """Flag each run of windows that directly follows an identical run, as happens in periodic text."""
    is_repeat = np.zeros(len(starts), bool)
    is_candidate = (
        (np.diff(starts) == run_lengths[:-1])
        & (np.diff(run_lengths) == 0)
        & (np.diff(leads) == 0)
    )
    run_prefixes = sliding_window_view(data, PREFIX_BYTES)[starts]
    is_candidate &= (run_prefixes[1:] == run_prefixes[:-1]).all(axis=1)
    for period in np.unique(run_lengths[:-1][is_candidate]):
        prev_idx = np.flatnonzero(is_candidate & (run_lengths[:-1] == period))
        mismatches = lengths_to_offsets(data[period:] != data[:-period])
        is_repeat[prev_idx + 1] = (
            mismatches[starts[prev_idx] + period + length - 1]
            == mismatches[starts[prev_idx]]
        )
    return is_repeat


def _sample_batch(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    buffer, offsets = text_buffer(batch["text"])
    for chunk_start in range(0, len(buffer) - length + 1, _WINDOW_BATCH_SIZE):
        data = buffer[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + length - 1]
        doc_bounds = offsets - chunk_start
        anchors = _find_anchors(data, length)
        anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        run_bounds = np.unique(
            np.concatenate([anchor_changes, doc_bounds, doc_bounds - length + 1]).clip(
                0, len(anchors)
            )
        )
        rows = np.searchsorted(doc_bounds, run_bounds[:-1], "right") - 1
        within_doc = run_bounds[:-1] + length <= doc_bounds[rows + 1]
        rows = rows[within_doc]
        starts = run_bounds[:-1][within_doc]
        run_lengths = np.diff(run_bounds)[within_doc]
        leads = anchors[starts] - starts

        sampled_idx = np.flatnonzero(
            ~_repeats_previous(data, length, starts, run_lengths, leads)
        )
        prefixes = sliding_window_view(data, PREFIX_BYTES)[anchors[starts[sampled_idx]]]
        yield pa.record_batch(
            {
                "prefix": binary_array(
                    prefixes.ravel(), np.arange(len(sampled_idx) + 1) * PREFIX_BYTES
                ).cast(pa.binary()),
                "key": batch["key"].take(rows[sampled_idx]),
                "start": (starts - doc_bounds[rows])[sampled_idx],
                "windows": run_lengths[sampled_idx],
                "lead": leads[sampled_idx],
                "periods": np.diff(sampled_idx, append=len(starts)),
            }
        )


def sample_suffixes(documents: DataFrame, length: int) -> DataFrame:
    """Return each anchor's suffix as ``prefix`` (its first ``PREFIX_BYTES`` bytes) and ``place`` (its location).

    A location represents ``windows`` consecutive windows of document ``key``. The first begins at byte ``start``,
    ``lead`` bytes before the anchor. Consecutive identical runs are run-length encoded as one location with a count
    in ``periods``, so that a megabyte of one character does not yield a million suffixes. Every window
    belongs to exactly one location.
    """
    if length < PREFIX_BYTES:
        raise ValueError(f"matches must be at least {PREFIX_BYTES} bytes long")

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], _BYTES_PER_BATCH):
                if sampled_batches := list(_sample_batch(batch[chunk], length)):
                    yield pa.concat_batches(sampled_batches)

    suffixes = documents.select(document_key().alias("key"), "text").mapInArrow(
        sample_partition, f"prefix binary, {LOCATION_FIELDS}"
    )
    return suffixes.select("prefix", F.struct(*suffixes.columns[1:]).alias("place"))
