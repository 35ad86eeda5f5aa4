"""Find duplicate byte windows across the text chunks in a single task, without materializing the windows.

Identical windows start at the same distance before their anchors. The chunks are therefore sorted twice: by the bytes
from the anchor onwards, and by the reversed bytes before it. Two windows match if their chunks' longest common
prefix (LCP) is long enough in both sort orders.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from chicane.llm.batches import text_buffer


def _rank_and_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and the LCP array of the sorted rows, padded with -1 at both ends."""
    rows = np.ascontiguousarray(rows)
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel())
    mismatches = rows[order[1:]] != rows[order[:-1]]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])
    return np.argsort(order), np.pad(lcp, 1, constant_values=-1)


def repeated_windows(
    texts: pa.Array, anchor_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk index and in-chunk start and end of each run of windows that also occur in another chunk.

    A chunk's anchor is ``anchor_offsets`` bytes into its text, and lies inside all its windows of ``length`` bytes.
    """
    data, offsets = text_buffer(texts)
    windows = sliding_window_view(np.pad(data, length), length)
    anchors = offsets[:-1] + anchor_offsets
    left_rank, left_lcp = _rank_and_lcp(windows[anchors, ::-1])
    right_rank, right_lcp = _rank_and_lcp(windows[anchors + length])
    # A window must fit within its chunk, and a chunk's longest match is with a neighbour in each sort order.
    max_offset = np.minimum(
        anchor_offsets, np.maximum(left_lcp[left_rank], left_lcp[left_rank + 1])
    )
    min_offset = length - np.minimum(
        np.diff(offsets) - anchor_offsets,
        np.maximum(right_lcp[right_rank], right_lcp[right_rank + 1]),
    )
    is_candidate = min_offset <= max_offset

    is_duplicate = np.zeros((len(texts), length + 2), bool)
    for offset in range(
        min_offset[is_candidate].min(initial=length),
        max_offset[is_candidate].max(initial=0) + 1,
    ):
        chunk_ids = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
        window_keys = (
            np.cumsum(left_lcp < offset)[left_rank[chunk_ids]] << 32
            | np.cumsum(right_lcp < length - offset)[right_rank[chunk_ids]]
        )
        _, inverse, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        chunk_ids = chunk_ids[counts[inverse] > 1]
        is_duplicate[chunk_ids, anchor_offsets[chunk_ids] - offset + 1] = True
    chunk_ids, run_bounds = np.nonzero(is_duplicate[:, 1:] != is_duplicate[:, :-1])
    return chunk_ids[::2], run_bounds[::2], run_bounds[1::2] + length - 1
