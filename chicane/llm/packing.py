"""Bin-pack tokenized documents into training sequences, splitting only those longer than a sequence.

Chunks are hash-partitioned into groups of bounded size, and each group is packed by best-fit decreasing. Nearly
full bins are final. The rest become the items of the next pass, which merges adjacent groups, and this repeats
until one group is left. Packing uses only ids and lengths; the tokens stay in one materialized table.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.llm.batches import (
    binary_array,
    concat_ranges,
    lengths_to_offsets,
    iter_text_chunks,
)
from chicane.llm.joins import unwrap_rows, wrap_rows
from chicane.llm.tokenizing import BYTES_PER_BATCH, distribute_encoder
from chicane.llm.workspace import Workspace, materialize_output

CAPACITY = 1024
GROUP_SIZE = 1 << 16
# Bins with at least this fraction free are repacked. It doubles each pass up to 0.5, where a group has at most
# one such bin, so the number of groups shrinks even if few bins can be merged.
_INITIAL_SLACK = 1 / 64


def _chunk_tokens(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    end_id: int,
) -> pa.RecordBatch:
    sizes = np.diff(offsets) + 1
    chunk_counts = -(-sizes // capacity)
    doc_index = np.repeat(np.arange(len(sizes)), chunk_counts)
    chunk_index = concat_ranges(0, chunk_counts)
    end = sizes[doc_index] - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": binary_array(
                np.insert(token_ids, offsets[1:], end_id), lengths_to_offsets(length)
            ).cast(pa.binary()),
        }
    )


def tokenize_and_chunk(
    documents: DataFrame,
    end_id: int,
    capacity: int = CAPACITY,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks of ``capacity``; the first may be shorter.

    Returns ``doc_id``, the zero-based chunk index ``piece``, ``start``, ``length``, and ``ids`` as little-endian
    uint32 values. Null or empty text yields one chunk containing only ``end_id``. Each row is treated as a
    separate document, regardless of its id.
    """
    get_encoder = distribute_encoder(documents.sparkSession, tokenizer)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_chunks(batch["text"], BYTES_PER_BATCH):
                yield _chunk_tokens(
                    batch["doc_id"][rows],
                    *get_encoder().encode(batch["text"][rows]),
                    capacity,
                    end_id,
                )

    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8("text").alias("text"),
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def best_fit(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in. Return each item's bin and offset within it.

    A bin's id is the index of its first item.
    """
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = 0  # Bit r is set while some bin has exactly r units free.
    bins, offsets = [], []
    for item, size in enumerate(sizes):
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bins, offsets


def _pack_groups(items: DataFrame, num_groups: int, capacity: int) -> DataFrame:
    """Pack each group and return every ``item`` with its ``bin``, its ``offset`` and the bin's ``load``.

    A group is a range of item hashes, and a bin takes the id of one of its items. When the next pass uses fewer
    groups, bins from adjacent groups therefore fall into the same one.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("size", "descending"), ("hash", "ascending"), ("item", "ascending")]
        )
        ids = group["item"].to_numpy()
        sizes = group["size"].to_numpy()
        bins, offsets = best_fit(sizes.tolist(), capacity)
        loads = np.bincount(bins, sizes).astype(np.int64)
        return pa.table(
            {"item": ids, "bin": ids[bins], "offset": offsets, "load": loads[bins]}
        )

    hashed = items.withColumn("hash", F.shiftrightunsigned(F.xxhash64("item"), 33))
    grouped = hashed.withColumn(
        "group", F.shiftright(F.col("hash") * num_groups, 31)
    ).groupBy("group")
    return grouped.applyInArrow(
        pack_group, "item long, bin long, offset long, load long"
    )


def _assign_bins(
    items: DataFrame, capacity: int, group_size: int, slack: float, workspace: Workspace
) -> DataFrame:
    """Return the final ``bin`` and ``offset`` of each ``item``, recursively repacking underfull bins."""
    num_groups = math.ceil(items.count() / group_size)
    assignments = _pack_groups(items, num_groups, capacity)
    if num_groups <= 1:
        return assignments.drop("load")
    assignments = workspace.table(assignments)
    underfull = assignments.filter(
        (F.col("item") == F.col("bin")) & (F.col("load") <= capacity * (1 - slack))
    )
    repacked = _assign_bins(
        underfull.selectExpr("item", "load AS size"),
        capacity,
        group_size,
        min(2 * slack, 0.5),
        workspace,
    )
    joined = assignments.join(repacked.toDF("bin", "outer_bin", "shift"), "bin", "left")
    return joined.selectExpr(
        "item",
        "coalesce(outer_bin, bin) AS bin",
        "offset + coalesce(shift, 0) AS offset",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = CAPACITY, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``. Each sequence is contiguous from offset 0.

    Every row, including duplicates, is assigned once. A null or negative length counts as 0, and a row of
    ``capacity`` or more gets its own sequence. A task packs about ``group_size`` rows at a time. Assignments
    depend on input row order, so they are reproducible only with the same partitioning.
    """
    if group_size < 2:
        raise ValueError("a group must hold at least two items")
    size = F.greatest(F.col("length").cast("long"), F.lit(0))
    # Materialize the generated ids before using them, so a task retry cannot renumber the rows.
    materialized = materialize_output(
        wrap_rows(chunks, item=F.monotonically_increasing_id(), size=size), "pieces"
    )
    short_chunks = materialized.filter(F.col("size") < capacity)
    full_chunks = materialized.filter(F.col("size") >= capacity).withColumns(
        {"bin": F.col("item"), "offset": F.lit(0)}
    )
    with Workspace(chunks.sparkSession) as workspace:
        assignments = materialize_output(
            _assign_bins(
                short_chunks.drop("row"),
                capacity,
                group_size,
                _INITIAL_SLACK,
                workspace,
            ),
            "places",
        )
    packed = short_chunks.join(assignments, "item").unionByName(full_chunks)
    return unwrap_rows(packed, {"sequence_id": F.col("bin"), "offset": F.col("offset")})


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
