"""Incremental token counting that avoids re-encoding the whole text after an edit.

A document is split into segments at pre-token boundaries, so the segments' token counts add up exactly. A
segment tree stores their character and token counts, with sums in the internal nodes. An edit locates its segments
by descending the character sums. Only those segments are re-encoded, and only their ancestors are updated.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.llm.batches import iter_text_chunks
from chicane.llm.joins import unwrap_rows, wrap_rows
from chicane.llm.tokenizing import (
    BOUNDARY,
    BYTES_PER_BATCH,
    Encoder,
    distribute_encoder,
)

SEGMENT_CHARS = 256
TREE_TYPE = "struct<chars:array<int>,tokens:array<int>>"
EDITS_TYPE = "array<struct<start:bigint,length:bigint,text:string>>"
_RESULT_TYPE = f"text string, token_tree {TREE_TYPE}, n_tokens_before long, n_tokens long, n_reencoded long"
_SUMS_TYPE = pa.list_(pa.int32())


def _split_segments(text: str, size: int) -> list[str]:
    """Split the text at the first pre-token boundary after every ``size`` characters."""
    return re.findall(rf"(?s).{{1,{size}}}.*?(?:{BOUNDARY}|\Z)", text)


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    """Build a binary sum tree in heap order: the root at 1, and the children of ``n`` at ``2n`` and ``2n + 1``."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * width + list(leaves) + [0] * (width - len(leaves))
    for node in reversed(range(1, width)):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


def _set_leaf(nodes: list[int], leaf: int, value: int) -> None:
    node = len(nodes) // 2 + leaf
    delta = value - nodes[node]
    while node:
        nodes[node] += delta
        node //= 2


@dataclass
class SegmentTree:
    """A text with its character and token sum trees. ``pending`` maps leaf indices to segments not yet encoded."""

    text: str
    chars: list[int]
    tokens: list[int]
    pending: dict[int, str] = field(default_factory=dict)

    @classmethod
    def of(cls, text: str, stored_tree: dict | None, size: int) -> SegmentTree:
        """Reuse the stored tree if it matches the text length, or build a new one with every segment pending."""
        if (
            stored_tree
            and stored_tree["chars"]
            and stored_tree["tokens"]
            and stored_tree["chars"][1:2] == [len(text)]
        ):
            return cls(text, stored_tree["chars"], stored_tree["tokens"])
        segments = _split_segments(text, size)
        chars = _build_sum_tree([len(segment) for segment in segments])
        return cls(text, chars, [0] * len(chars), dict(enumerate(segments)))

    def replace(self, start: int, length: int, replacement: str, size: int) -> None:
        """Replace a character range and mark the affected segments as pending."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        # A boundary depends on both adjacent characters, so extend the affected range by one on each side.
        first_leaf, span_start, _ = self._find(start - 1)
        last_leaf, _, span_end = self._find(end)
        segments = _split_segments(
            self.text[span_start:start] + replacement + self.text[end:span_end], size
        )
        self.text = self.text[:start] + replacement + self.text[end:]

        num_leaves = last_leaf - first_leaf + 1
        if (
            len(segments) == num_leaves + 1
            and len(segments[-2]) + len(segments[-1]) <= 2 * size
        ):
            segments[-2:] = ["".join(segments[-2:])]
        if len(segments) > num_leaves:
            self._insert_leaves(last_leaf + 1, len(segments) - num_leaves)
        for leaf, segment in zip_longest(
            range(first_leaf, first_leaf + max(num_leaves, len(segments))),
            segments,
            fillvalue="",
        ):
            _set_leaf(self.chars, leaf, len(segment))
            self.pending[leaf] = segment

    def _find(self, position: int) -> tuple[int, int, int]:
        """Return the leaf index, start and end of the segment containing ``position``, clamped to the text."""
        position = min(max(position, 0), len(self.text) - 1)
        node, start, width = 1, 0, len(self.chars) // 2
        while node < width:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - width, start, start + self.chars[node]

    def _insert_leaves(self, index: int, count: int) -> None:
        """Add empty leaves for a long insertion. Rebuilds the sum trees without re-encoding."""
        width = len(self.chars) // 2
        trailing_leaves = [
            leaf for leaf in range(index, width) if self.chars[width + leaf]
        ]
        old_indices = [*range(index), *[None] * count, *trailing_leaves]
        self.pending = {
            leaf: self.pending[old]
            for leaf, old in enumerate(old_indices)
            if old in self.pending
        }
        self.chars, self.tokens = (
            _build_sum_tree(
                [0 if old is None else nodes[width + old] for old in old_indices]
            )
            for nodes in (self.chars, self.tokens)
        )


def encode_pending(trees: Sequence[SegmentTree], encoder: Encoder) -> list[int]:
    """Count tokens for all pending segments in one call. Return the number of characters encoded per tree."""
    segments = [segment for tree in trees for segment in tree.pending.values()]
    token_counts = iter(encoder.count(pa.array(segments, pa.large_string())).tolist())
    encoded_chars = [sum(map(len, tree.pending.values())) for tree in trees]
    for tree in trees:
        for leaf in tree.pending:
            _set_leaf(tree.tokens, leaf, next(token_counts))
        tree.pending = {}
    return encoded_chars


def _count_batch_tokens(
    texts: pa.Array,
    stored_trees: pa.Array,
    edits: pa.Array,
    encoder: Encoder,
    size: int,
) -> pa.StructArray:
    trees = [
        SegmentTree.of(text or "", tree, size)
        for text, tree in zip(texts.to_pylist(), stored_trees.to_pylist())
    ]
    encode_pending(trees, encoder)
    counts_before = [tree.tokens[1] for tree in trees]
    edits = [
        [edit for edit in row_edits or [] if edit] for row_edits in edits.to_pylist()
    ]
    for tree, row_edits in zip(trees, edits):
        for edit in row_edits:
            tree.replace(
                edit["start"] or 0, edit["length"] or 0, edit["text"] or "", size
            )
    reencoded_chars = encode_pending(trees, encoder)
    sums = [
        pa.array([tree.chars for tree in trees], _SUMS_TYPE),
        pa.array([tree.tokens for tree in trees], _SUMS_TYPE),
    ]
    columns = {
        "text": pa.array(
            [tree.text if row_edits else None for tree, row_edits in zip(trees, edits)],
            pa.string(),
        ),
        "token_tree": pa.StructArray.from_arrays(sums, ["chars", "tokens"]),
        "n_tokens_before": counts_before,
        "n_tokens": [tree.tokens[1] for tree in trees],
        "n_reencoded": reencoded_chars,
    }
    return pa.record_batch(columns).to_struct_array()


def count_tokens(
    documents: DataFrame,
    edits: Column | None = None,
    tree: Column | None = None,
    tokenizer: str | None = None,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Apply each document's ``edits`` to its ``text`` and compute exact token counts, without a shuffle.

    Adds ``n_tokens_before``, ``n_tokens``, ``n_reencoded`` (the number of characters re-encoded due to the edits)
    and ``token_tree``. Persist ``token_tree`` with the text and pass it as ``tree`` on the next run, with the same
    tokenizer. A row whose tree is null or does not match the text length is first encoded in full.

    ``edits`` is an array of ``(start, length, text)`` in code points. Edits apply sequentially, with each range
    clamped to the current text. Null edits are skipped, and null fields default to 0 or empty. A null text is
    treated as empty and stays null unless edited. Rows are processed independently, so ids are not used.
    """
    get_encoder = distribute_encoder(documents.sparkSession, tokenizer)

    @F.arrow_udf(_RESULT_TYPE)
    def count_tokens_udf(
        texts: pa.Array, stored_trees: pa.Array, batch_edits: pa.Array
    ) -> pa.Array:
        slices = iter_text_chunks(texts, BYTES_PER_BATCH)
        return pa.concat_arrays(
            [
                _count_batch_tokens(
                    texts[s],
                    stored_trees[s],
                    batch_edits[s],
                    get_encoder(),
                    segment_chars,
                )
                for s in slices
            ]
        )

    counts_col = count_tokens_udf(
        F.make_valid_utf8("text"),
        F.lit(tree).cast(TREE_TYPE),
        F.lit(edits).cast(EDITS_TYPE),
    )
    wrapped_df = wrap_rows(documents, counted=counts_col)
    result_cols = {
        name: F.col("counted")[name]
        for name in wrapped_df.schema["counted"].dataType.names
    }
    return unwrap_rows(
        wrapped_df, result_cols | {"text": F.coalesce("counted.text", "row.text")}
    )
