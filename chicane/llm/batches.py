"""Views of Arrow batches for NumPy code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the ``len(texts) + 1`` offsets that bound them. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def iter_text_chunks(texts: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive runs of whole texts, each of about ``size`` bytes unless one text is longer."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    portion = (np.cumsum(lengths) - lengths) // size
    firsts = np.flatnonzero(np.diff(portion, prepend=-1)).tolist()
    return (slice(first, end) for first, end in pairwise([*firsts, len(texts)]))


def each_as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The texts one at a time in UTF-8. Null is empty."""
    data, offsets = text_buffer(texts)
    return (data[start:end].tobytes() for start, end in pairwise(offsets.tolist()))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between neighbouring offsets, which count its elements, without copying them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """The bounds of stretches of these lengths when they are laid end to end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    ranges = np.repeat(starts - offsets[:-1], lengths)
    ranges += np.arange(offsets[-1])
    return ranges
