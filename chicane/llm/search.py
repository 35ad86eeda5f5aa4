"""Exact top-k search by integer inner product over a bit-sliced index.

The index is a table of blocks, each holding a few thousand quantised vectors as bitmaps. Every query block is
joined with every index block, and each pair emits only ``k`` rows per query. Task memory therefore
depends only on the two block sizes, regardless of the number of vectors or duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chicane.llm.bit_slices import (
    to_bitmap,
    to_slices,
    top_rows,
    values_at,
    weighted_sums,
)
from chicane.llm.workspace import materialize_output
from chicane.session import SHUFFLE_PARTITIONS

SCALE = 256
BLOCK_ROWS = 4096
BLOCK_QUERIES = 2048
_QUERY_BATCH_SIZE = 128


def quantise(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantising each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Drops rows with a null id, vectors that are null or contain a null or non-finite component, and vectors
    whose squared norm would overflow a long.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    # Null, infinity and NaN all fail the comparison.
    fits_in_long = (
        F.aggregate(
            scaled, F.lit(0.0), lambda acc, value: acc + F.pow(F.abs(value) + 1, 2)
        )
        < 2.0**63
    )
    valid_embeddings = embeddings.filter(fits_in_long & F.col("vec_id").isNotNull())
    vector = F.transform(scaled, lambda value: F.floor(value))
    return valid_embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def _to_padded_matrix(vectors: pa.ListArray, min_width: int) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    lengths = vectors.value_lengths().to_numpy()
    value_mask = np.arange(lengths.max(initial=min_width)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, np.int64)
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Index the output of ``quantise`` without a shuffle. The result is a regular table that can be stored and reused.

    Each block contains its sorted ``ids``, the minimum of each component as ``floors``, and the bit ``slices`` of
    the vectors after subtracting those minimums.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), block_rows):
                block = batch.slice(offset, block_rows).sort_by("vec_id")
                matrix = _to_padded_matrix(block["vector"], 1)
                min_values = matrix.min(axis=0)
                slices = to_slices(
                    np.ascontiguousarray((matrix - min_values).T)
                ).tobytes()
                yield pa.record_batch(
                    {
                        "ids": [block["vec_id"].to_numpy()],
                        "floors": [min_values],
                        "slices": [slices],
                    }
                )

    schema = "ids array<long>, floors array<long>, slices binary"
    return vectors.select("vec_id", "vector").mapInArrow(build_blocks, schema)


def _search_block(
    block_pair: pa.RecordBatch, k: int, exclude_self: bool
) -> Iterator[pa.RecordBatch]:
    ids = block_pair["ids"].flatten().to_numpy()
    min_values = block_pair["floors"].flatten().to_numpy()
    slices = np.frombuffer(block_pair["slices"][0].as_py(), "<u8").reshape(
        -1, len(min_values), math.ceil(len(ids) / 64)
    )
    queries = block_pair["queries"].flatten()
    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_batch = queries.slice(offset, _QUERY_BATCH_SIZE)
        query_ids = query_batch.field("vec_id").to_numpy()
        weights = _to_padded_matrix(query_batch.field("vector"), len(min_values))[
            :, : len(min_values)
        ]
        sums, bias = weighted_sums(slices, weights)
        query_idx, row_idx = top_rows(
            sums, to_bitmap((ids != query_ids[:, None]) | (not exclude_self)), k
        )
        # Intermediate values may overflow and wrap, but the final score fits in a long, so it is exact.
        scores = (values_at(sums, query_idx, row_idx) - np.uint64(bias % 2**64)).view(
            np.int64
        ) + (weights @ min_values)[query_idx]
        yield pa.record_batch(
            {"query_id": query_ids[query_idx], "vec_id": ids[row_idx], "score": scores}
        )


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` is the output of ``quantise``. Ties are broken by ascending ``vec_id``. With ``exclude_self``, rows with
    the query's id are excluded. Shorter vectors are zero-padded. Duplicate candidates can occupy several
    ranks, identical queries are deduplicated, and different queries with the same id share one ranking.
    """
    queries = materialize_output(
        queries.select("vec_id", "vector").distinct(), "queries"
    )
    num_blocks = max(math.ceil(queries.count() / block_queries), 1)
    # Hash the index into enough buckets (lanes) for the (query block, lane) join keys to fill every partition.
    num_lanes = math.ceil(
        4 * int(queries.sparkSession.conf.get(SHUFFLE_PARTITIONS)) / num_blocks
    )
    index = index.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(num_lanes)))
    nonempty_lanes = index.agg(F.collect_set("lane")).scalar()

    query_blocks = queries.groupBy(
        F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_blocks))
        .cast("int")
        .alias("block")
    )
    query_blocks = query_blocks.agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("queries")
    )
    query_blocks = query_blocks.withColumn("lane", nonempty_lanes).withColumn(
        "lane", F.explode("lane")
    )
    replicated_index = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    # Spark's size estimates ignore the replicated rows, so force a sort-merge join to avoid broadcasting either side.
    block_pairs = replicated_index.join(query_blocks.hint("merge"), ["block", "lane"])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield from _search_block(batch.slice(row_idx, 1), k, exclude_self)

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    candidates = block_pairs.mapInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
