"""Near-duplicate detection using SimHash fingerprints and a deletion-variant index.

Two fingerprints within Hamming distance ``d``, split into ``d // 2 + 1`` segments, differ in at most one bit of some
segment. Each distinct segment is therefore indexed under its variants with one bit as a wildcard, an equi-join
pairs the segments that share a variant, and the resulting candidate fingerprints are verified. These segments
are longer than the ``d + 1`` that exact matching needs, so they produce far fewer false positives.

Fingerprints are deduplicated before the search, oversized buckets are split without losing any matches,
and verification emits a spanning forest rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.llm.batches import each_as_bytes
from chicane.llm.components import EDGE_TYPE, connected_components, contract_edges
from chicane.llm.joins import (
    broadcast_if_small,
    document_key,
    salted_join,
    hint_sort_merge,
    unwrap_rows,
    wrap_rows,
)
from chicane.llm.workspace import Workspace, materialize_output

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 1024
_SEED = 42
_BITS = 64
_SHINGLE_BATCH_SIZE = 1 << 15
# Within a sub-bucket of an oversized bucket, fingerprints can differ in the wildcard and this many other bits.
_FREE_BITS = 16


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a long: the bits set in over half the XXH64 hashes of the text's word shingles.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Text with too few words forms a single shingle.
    Null text or text without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text_bytes, shingle_words)
            for text_bytes in each_as_bytes(texts)
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return compute_fingerprints(text)


def _bitmask_literal(bits: Iterable[int]) -> str:
    """Return a SQL long literal with the given bits set."""
    return f"{np.uint64(sum(1 << bit for bit in bits)).astype(np.int64)}L"


def _segment_literals(literals_by_segment: Iterable[Iterable[str]]) -> Column:
    """Look up the array of literals for a row's ``segment``."""
    arrays = ", ".join(
        f"array({', '.join(literals)})" for literals in literals_by_segment
    )
    return F.expr(f"array({arrays})[segment]")


def _sub_bucket_masks(segment: range, max_distance: int) -> list[str]:
    """Build masks of bits outside a segment so that fingerprints within ``max_distance`` match under at least one."""
    other_bits = [bit for bit in range(_BITS) if bit not in segment]
    blocks = list(batched(other_bits, _FREE_BITS // max(max_distance, 1)))
    return [
        _bitmask_literal(sum(subset, ()))
        for subset in combinations(blocks, max(len(blocks) - max_distance, 0))
    ]


def _buckets(fingerprint_segments: DataFrame, segments: list[range]) -> DataFrame:
    """Return each segment value's buckets and their ``size``: one if it is shared, plus one per one-bit neighbour."""
    value_counts = fingerprint_segments.groupBy("segment", "value").agg(
        F.count("*").alias("size")
    )
    wildcards = F.explode(
        _segment_literals(
            [_bitmask_literal([bit]) for bit in bits] for bits in segments
        )
    )
    variants = value_counts.withColumn("wildcard", wildcards).withColumn(
        "variant", F.expr("value & ~wildcard")
    )
    # Only two distinct values can share a variant, one for each state of its wildcard bit.
    bit_unset = variants.filter("value = variant").select(
        "variant", "wildcard", "segment", "size"
    )
    bit_set = variants.filter("value != variant").select(
        "variant", "wildcard", F.col("size").alias("other_size")
    )
    # Spark's size estimates ignore explode, so without the hint it would broadcast dozens of rows per fingerprint.
    neighbours = bit_unset.join(bit_set.hint("merge"), ["variant", "wildcard"]).select(
        "segment",
        F.explode(F.array("variant", F.expr("variant | wildcard"))).alias("value"),
        F.xxhash64("variant", "wildcard").alias("bucket"),
        (F.col("size") + F.col("other_size")).alias("size"),
    )
    return (
        value_counts.filter("size > 1")
        .withColumn("bucket", F.xxhash64("segment", "value"))
        .unionByName(neighbours)
    )


def _near_pairs(buckets: pa.ListArray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield each bucket's fingerprint pairs within ``max_distance``, vectorised over buckets one offset at a time."""
    fingerprints = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    active_idx = np.arange(len(fingerprints))
    for offset in range(1, sizes.max(initial=0)):
        active_idx = active_idx[active_idx + offset < bucket_ends[active_idx]]
        pairs = np.stack([fingerprints[active_idx], fingerprints[active_idx + offset]])
        yield pairs[
            :, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
        ]


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values, with the same connectivity as all pairs within the distance.

    A bucket larger than ``max_bucket_size`` is split on the bits outside its segment, into sub-buckets of at most
    2 ** 17 fingerprints regardless of the data. ``max_bucket_size`` does not affect connectivity.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError(
            "max_distance must be 0 to 5; beyond that the segments are too short to tell texts apart"
        )
    num_segments = max_distance // 2 + 1
    segments = [
        range(_BITS * i // num_segments, _BITS * (i + 1) // num_segments)
        for i in range(num_segments)
    ]
    segment_values = F.array(
        *(F.expr(f"fingerprint & {_bitmask_literal(bits)}") for bits in segments)
    )
    fingerprint_segments = fingerprints.select(
        "fingerprint", F.posexplode(segment_values).alias("segment", "value")
    )

    masks = F.when(
        F.col("size") > max_bucket_size,
        _segment_literals(_sub_bucket_masks(bits, max_distance) for bits in segments),
    )
    buckets = (
        fingerprint_segments.join(
            _buckets(fingerprint_segments, segments).hint("merge"), ["value", "segment"]
        )
        .withColumn("mask", F.explode_outer(masks))
        .groupBy(F.xxhash64("bucket", "mask", F.expr("fingerprint & mask")))
        .agg(F.collect_list("fingerprint").alias("cell"))
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            pairs
            for batch in batches
            for pairs in _near_pairs(batch["cell"], max_distance)
        )

    return (
        buckets.select("cell")
        .filter(F.size("cell") > 1)
        .mapInArrow(verify_candidates, EDGE_TYPE)
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's key, id, fingerprint and component.

    For groups with multiple rows, ``leader`` holds the key of the canonical document.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed = materialize_output(
        documents.select(document_key().alias("key"), "doc_id", fingerprint),
        "fingerprints",
    )
    agg_exprs = [
        *(F.min(name).alias(name) for name in ("component_id", "leader")),
        F.sum("rows").alias("rows"),
    ]
    with Workspace(documents.sparkSession) as workspace:
        singletons = hashed.selectExpr(
            "fingerprint", "doc_id AS component_id", "key AS leader", "1 AS rows"
        )
        nodes = workspace.table(singletons.groupBy("fingerprint").agg(*agg_exprs))
        roots = connected_components(
            link_fingerprints(nodes, max_distance), workspace
        ).toDF("fingerprint", "root")
        nodes = hint_sort_merge(nodes).join(roots, "fingerprint", "left")
        groups = nodes.groupBy(F.coalesce("root", "fingerprint").alias("root")).agg(
            *agg_exprs
        )
        groups = workspace.table(groups.filter("rows > 1").drop("rows"))
        linked = salted_join(
            hint_sort_merge(roots), groups, "root", spread_by="fingerprint"
        ).drop("root")
        labels = materialize_output(
            linked.unionByName(groups.withColumnRenamed("root", "fingerprint")),
            "groups",
        )
    labelled = salted_join(
        hint_sort_merge(hashed), labels, "fingerprint", spread_by="key", how="left"
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Texts without words
    share fingerprint 0 and are linked like any others. Duplicate input rows are preserved.
    Rows with a null id are linked too; ``component_id`` is null only if every id in the group is null.
    """
    return _assign_groups(documents, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each group from ``near_duplicate_groups``, keeping the full row with the smallest id.

    Null ids sort last, and ties are broken by a hash of the text. If several rows match on both,
    an arbitrary one is kept.
    """
    group_members = _assign_groups(documents, shingle_words, max_distance).filter(
        F.col("leader").isNotNull()
    )
    duplicate_keys = group_members.groupBy(
        "key", F.expr("key = leader").alias("stays")
    ).count()
    duplicate_keys = materialize_output(
        duplicate_keys.filter("NOT stays OR count > 1").drop("count"), "verdicts"
    )
    rows = wrap_rows(documents, key=document_key())
    repeated_leader_keys = duplicate_keys.filter("stays")
    deduplicated = rows.join(broadcast_if_small(duplicate_keys), "key", "left_anti")
    if not repeated_leader_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            rows.join(
                broadcast_if_small(repeated_leader_keys), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return unwrap_rows(deduplicated)
