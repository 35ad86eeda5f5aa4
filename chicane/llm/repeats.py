"""Exact substring deduplication: remove every passage that occurs more than once in a corpus, at byte level.

The suffix index yields a small set of candidate locations. Only the text around those is extracted, as
*fragments*: runs of windows that share an anchor. Sorting makes identical fragments adjacent, and all their windows
are duplicates. Fragments that match only on their *core*, the bytes common to all their windows, are compared window
by window within a task. If a core may cross a batch boundary, its fragments are instead split into smaller
ones and sorted again, down to single windows. The range partitioning for each sort also splits identical
fragments across partitions, so a passage shared by every document does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chicane.llm.joins import (
    KEY_TYPE,
    broadcast_if_small,
    document_key,
    unwrap_rows,
    wrap_rows,
)
from chicane.llm.suffix_index import SuffixIndex
from chicane.llm.suffixes import PREFIX_BYTES, sample_suffixes
from chicane.llm.windows import repeated_windows
from chicane.llm.workspace import Workspace, materialize_output
from chicane.operators.keyed import union_all
from chicane.session import shuffle_width

MIN_LENGTH = 400
BATCHES = 3
_FAN_OUT = 8
_COMPARISON_SCHEMA = f"key {KEY_TYPE}, start long, end long, lead long, found boolean, repeated boolean, text binary"


def _extract_fragments(
    documents: DataFrame, locations: DataFrame, length: int
) -> DataFrame:
    """Extract the text at each location. Locations are grouped by document so each document is shuffled only once."""
    locations_by_key = locations.groupBy("key").agg(
        F.collect_set(F.struct("start", "windows", "lead", "periods")).alias("places")
    )
    texts = documents.select(
        document_key().alias("key"), F.col("text").cast("binary").alias("data")
    )
    joined = texts.join(locations_by_key, "key").select(
        "key", "data", F.inline("places")
    )
    text = F.substring("data", F.col("start") + 1, F.col("windows") + length - 1)
    return joined.select(
        "key",
        "start",
        "lead",
        (F.col("periods") > 1).alias("repeated"),
        text.alias("text"),
    )


def _split_fragments(fragments: DataFrame, width: int, length: int) -> DataFrame:
    """Split fragments wherever the window-to-anchor offset crosses a multiple of ``width``.

    Identical windows have the same anchor offset, so they end up in fragments with the same ``core``.
    """
    min_lead = f"lead - octet_length(text) + {length}"
    blocks = fragments.selectExpr(
        "*",
        f"explode(sequence(({min_lead}) div {width} * {width}, lead, {width})) AS nearest",
    )
    block_max_lead = f"least(nearest + {width - 1}, {length - PREFIX_BYTES})"
    first_lead = f"least(lead, {block_max_lead})"
    last_lead = f"greatest({min_lead}, nearest)"
    return blocks.selectExpr(
        f"xxhash64(nearest, substr(text, lead - nearest + 1, {length} + nearest - {block_max_lead})) AS core",
        f"substr(text, lead - {first_lead} + 1, {first_lead} - {last_lead} + {length}) AS text",
        "key",
        f"start + lead - {first_lead} AS start",
        f"{first_lead} AS lead",
        "repeated",
    )


def _compare_neighbours(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Flag duplicates among sorted fragments as ``found``, keeping the text of those that need another pass.

    A fragment identical to an adjacent one is a full match. If a core has several distinct texts, not all of them
    known duplicates, their shared windows are flagged too. The first and last core of a batch may continue in another
    batch, so one copy of each of their texts is carried over to the next pass.
    """
    for batch in filter(len, batches):
        texts = batch["text"]
        cores = batch["core"].to_numpy()
        already_repeated = batch["repeated"].to_numpy(zero_copy_only=False)
        is_new_core = np.append(True, cores[1:] != cores[:-1])
        is_new_text = is_new_core | np.append(
            True, pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        )
        core_ids = np.cumsum(is_new_core) - 1
        text_ids = np.cumsum(is_new_text) - 1
        is_repeated = already_repeated | (np.bincount(text_ids) > 1)[text_ids]
        is_unresolved = (np.bincount(core_ids, is_new_text) > 1) & (
            np.bincount(core_ids, ~is_repeated) > 0
        )
        at_boundary = (core_ids == 0) | (core_ids == core_ids[-1])
        is_new_match = is_repeated & ~already_repeated
        carry_over = is_new_text & at_boundary
        columns = {
            "key": batch["key"],
            "start": batch["start"],
            "end": pc.add(batch["start"], pc.binary_length(texts)),
            "lead": batch["lead"],
            "found": is_new_match,
            "repeated": is_repeated,
            "text": pc.if_else(carry_over, texts, None),
        }
        full_fragments = pa.record_batch(columns).filter(is_new_match | carry_over)
        yield pa.concat_batches(
            [
                full_fragments,
                _find_partial_matches(
                    batch.filter(is_new_text & is_unresolved[core_ids] & ~at_boundary),
                    length,
                ),
            ]
        )


def _find_partial_matches(fragments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the runs of windows that occur in more than one fragment, flagged as ``found``."""
    starts = fragments["start"].to_numpy()
    leads = fragments["lead"].to_numpy()
    rows, match_starts, match_ends = repeated_windows(fragments["text"], leads, length)
    columns = {
        "key": fragments["key"].take(rows),
        "start": starts[rows] + match_starts,
        "end": starts[rows] + match_ends,
        "lead": leads[rows] - match_starts,
        "found": np.ones(len(rows), bool),
        "repeated": np.ones(len(rows), bool),
        "text": pa.nulls(len(rows), fragments["text"].type),
    }
    return pa.record_batch(columns)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted array per key."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def repeated_spans(
    documents: DataFrame, locations: DataFrame, length: int
) -> DataFrame:
    """Return the ``key`` and ``spans`` of each document that contains repeated text.

    ``locations`` must be the matches of an index built from exactly these documents.
    """
    span_dfs = [
        locations.filter("periods > 1").withColumn(
            "end", F.expr(f"start + periods * windows + {length - 1}")
        )
    ]
    widths = [1]
    while widths[-1] <= length - PREFIX_BYTES:
        widths.append(widths[-1] * _FAN_OUT)

    with Workspace(documents.sparkSession) as workspace:
        fragments = _extract_fragments(documents, locations, length)
        for width in reversed(widths):
            partitioned = _split_fragments(fragments, width, length).repartitionByRange(
                "core", F.xxhash64("text"), "key", "start"
            )
            sorted_fragments = partitioned.sortWithinPartitions("core", "text")
            compared = workspace.table(
                sorted_fragments.mapInArrow(
                    partial(_compare_neighbours, length=length), _COMPARISON_SCHEMA
                )
            )
            span_dfs.append(compared.filter("found"))
            fragments = compared.filter(F.col("text").isNotNull())
        # Only single windows from batch boundaries remain, with at most one copy per batch.
        span_dfs.append(
            fragments.withColumn(
                "copies", F.count("*").over(Window.partitionBy("text"))
            ).filter("copies > 1")
        )
        return materialize_output(
            _merge_spans(
                union_all(df.select("key", "start", "end") for df in span_dfs)
            ),
            "repeats",
        )


def _with_spans(documents: DataFrame, length: int, batches: int) -> DataFrame:
    spark = documents.sparkSession
    with Workspace(spark) as workspace:
        with Workspace(spark) as index_workspace:
            index = SuffixIndex(
                spark, index_workspace.new_path(), length, shuffle_width(spark)
            )
            batch_col = F.pmod(F.hash("place.key"), F.lit(batches))
            suffixes = index_workspace.table(
                sample_suffixes(documents, length).withColumn("batch", batch_col),
                ["batch"],
            )
            for batch_id in range(batches):
                index.add_suffixes(suffixes.filter(F.col("batch") == batch_id))
            matches = workspace.table(index.matches())
        spans = repeated_spans(documents, matches, length)
    rows = wrap_rows(documents, key=document_key()).join(
        broadcast_if_small(spans, F.size("spans")), "key", "left"
    )
    data = F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
    return rows.withColumns({"data": data, "spans": F.coalesce("spans", F.array())})


def _text_outside_spans(adjust_boundary: Callable[[Column, int], Column]) -> Column:
    """Return the bytes of ``data`` outside ``spans`` as a string. ``adjust_boundary`` may shift gap ends inwards."""
    starts = F.array_prepend(F.col("spans.end"), F.lit(0).cast("long"))
    ends = F.array_append(F.col("spans.start"), F.octet_length("data").cast("long"))

    def extract_gap(start: Column, end: Column) -> Column:
        return F.substring(
            "data",
            adjust_boundary(start, 1) + 1,
            adjust_boundary(end, -1) - adjust_boundary(start, 1),
        ).cast("string")

    return F.array_join(F.zip_with(starts, ends, extract_gap), "")


def _span_text(span: Column) -> Column:
    return F.substring("data", span["start"] + 1, span["end"] - span["start"]).cast(
        "string"
    )


def _to_character_boundary(position: Column, step: int) -> Column:
    boundary = position + 3 * step
    for candidate in (position + 2 * step, position + step, position):
        is_continuation_byte = F.substring("data", candidate + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        boundary = F.when(is_continuation_byte, boundary).otherwise(candidate)
    return boundary


def _strip_spans(rows: DataFrame) -> DataFrame:
    text = F.when(
        F.size("spans") > 0, _text_outside_spans(_to_character_boundary)
    ).otherwise(F.col("row.text"))
    return unwrap_rows(rows, {"text": text})


def find_repeats(
    documents: DataFrame, length: int = MIN_LENGTH, batches: int = BATCHES
) -> DataFrame:
    """Add ``spans``, the maximal ranges ``[start, end)`` of repeated UTF-8 bytes, and ``kept``, the remaining bytes.

    A byte is repeated if it is part of a ``length``-byte substring that also occurs at another position, in the same
    document or another; all occurrences are marked. Null text is treated as empty. Duplicate rows count as copies
    of each other, and ids are ignored. The corpus is indexed in ``batches`` parts, which does not affect the result.
    """
    remaining_bytes = _text_outside_spans(lambda position, step: position).cast(
        "binary"
    )
    return unwrap_rows(
        _with_spans(documents, length, batches),
        {"spans": F.col("spans"), "kept": remaining_bytes},
    )


def remove_spans(documents: DataFrame) -> DataFrame:
    """Remove the ``spans`` added by ``find_repeats`` from ``text``, like ``remove_repeats`` without a new search."""
    return _strip_spans(
        wrap_rows(documents, data=F.col("text").cast("binary"), spans=F.col("spans"))
    )


def remove_repeats(
    documents: DataFrame,
    length: int = MIN_LENGTH,
    batches: int = BATCHES,
    only: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return every document with the spans detected by ``find_repeats`` removed from its ``text``.

    If ``only`` is given, a span is removed only when its text satisfies that predicate. A character partially
    covered by a span is removed entirely, so the text remains valid UTF-8. Null text stays null.
    """
    rows = _with_spans(documents, length, batches)
    if only:
        rows = rows.withColumn(
            "spans", F.filter("spans", lambda span: only(_span_text(span)))
        )
    return _strip_spans(rows)
