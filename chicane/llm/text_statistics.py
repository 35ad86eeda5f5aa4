"""Document-level statistics that distinguish prose from low-quality text in any space-delimited language."""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chicane.llm.batches import each_as_bytes

# Each byte group yields one statistic: the fraction of the text's bytes in that group.
_BYTE_GROUPS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,",
    "other_punctuation": string.punctuation.encode().translate(None, b".,"),
    "non_ascii": bytes(range(128, 256)),
}
_MEMBERSHIP = np.array(
    [[byte in group for byte in range(256)] for group in _BYTE_GROUPS.values()],
    np.int64,
)
_SIZE_STATISTICS = ("words", "bytes_per_word", "words_per_line")
_RATIO_STATISTICS = (
    "short_words",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
    "repeated_lines",
    "unfinished_lines",
)
STATISTICS = (*_SIZE_STATISTICS, *_RATIO_STATISTICS, *_BYTE_GROUPS)


def _compute_statistics(text: bytes) -> np.ndarray:
    words = text.split()
    if not words:
        return np.zeros(len(STATISTICS))
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    word_counts = Counter(words)
    sizes = [len(words), sum(map(len, words)) / len(words), len(words) / len(lines)]
    ratios = [
        sum(count for word, count in word_counts.items() if len(word) <= 3)
        / len(words),
        1 - len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        (len(words[2:]) - len(set(zip(words, words[1:], words[2:])))) / len(words),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(not line.endswith((b".", b"!", b"?", b'"')) for line in lines) / len(lines),
    ]
    byte_ratios = (
        _MEMBERSHIP
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text)
    )
    return np.concatenate([np.log1p(sizes), np.sqrt(ratios), np.sqrt(byte_ratios)])


def text_statistics(text: Column | str) -> Column:
    """Compute ``STATISTICS`` as an array, applying log1p to sizes and a square root to ratios to stabilise variance.

    Null, empty or blank text yields all zeros.
    """

    @F.arrow_udf("array<float>")
    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        values = np.array(
            [_compute_statistics(text_bytes) for text_bytes in each_as_bytes(texts)],
            np.float32,
        ).ravel()
        return pa.FixedSizeListArray.from_arrays(values, len(STATISTICS)).cast(
            pa.list_(pa.float32())
        )

    return compute_batch_statistics(text)
