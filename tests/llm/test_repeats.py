import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from chicane.llm import queries
from chicane.llm.repeats import find_repeats, remove_repeats, repeated_spans
from chicane.llm.suffix_index import (
    SORTED_BUCKET_SCAN_CONF,
    SuffixIndex,
    merge,
    merge_scan,
)
from chicane.llm.suffixes import sample_suffixes
from chicane.llm.workspace import Workspace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import get_data_folder, physical_plan, collect_sorted_rows, settings


def reference_repeated_spans(texts, length):
    """Map each text to its repeated spans and the bytes outside them by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[offset : offset + length])
        for data in encoded
        for offset in range(len(data) - length + 1)
    )
    result = {}
    for text, data in zip(texts, encoded):
        repeat_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - length + 1):
            if window_counts[hash(data[offset : offset + length])] > 1:
                repeat_mask[offset : offset + length] = True
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\x01+", repeat_mask.tobytes())
        ]
        result[text] = spans, np.frombuffer(data, np.uint8)[~repeat_mask].tobytes()
    return result


def decode_outside_spans(text, spans):
    data = text.encode()
    gaps = zip(
        [0, *(span["end"] for span in spans)],
        [*(span["start"] for span in spans), len(data)],
    )
    return "".join(data[start:end].decode(errors="ignore") for start, end in gaps)


def generate_overlapping_texts(count, seed):
    """Generate texts from overlapping substrings of one source, most of them near the minimum match length."""
    rng = random.Random(seed)
    source = generate_text(seed, 500, "ä b ç d e 日")
    sample_substring = lambda: source[
        (offset := rng.randrange(len(source))) : offset + rng.randint(15, 70)
    ]
    return [
        "|".join(
            sample_substring() + generate_text(rng.random(), rng.randrange(6))
            for _ in range(3)
        )
        for _ in range(count)
    ]


def test_spans_match_brute_force_across_batch_boundaries(spark):
    passage = generate_text(1, 20)
    min_match = generate_text(2, 40)[:64]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(120, seed=3),
        *(f"{i}{passage}{i * 7}" for i in range(150)),
        *(f"{marker}{min_match}{marker}" for marker in "<>"),
        *(f"{marker}{min_match[::-1][:63]}{marker}" for marker in "[]"),
        *("a" * size for size in (63, 64)),
        "b" * 64,
        "c" * 65,
        "xyz" * 60_000 + generate_text(4, 30_000) + generate_text(4, 50),
    ]
    rows = [
        *enumerate(texts),
        (1, generate_text(5, 30)),
        (1, generate_text(5, 30)),
        (None, generate_text(6, 30)),
        (None, generate_text(7, 30)),
    ]
    expected = reference_repeated_spans([text for _, text in rows], 64)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        actual = collect_dicts(
            find_repeats(
                with_conflicting_columns(make_documents(spark, rows)),
                length=64,
                batches=4,
            )
        )
    assert len(actual) == len(rows)
    assert_conflicting_columns_preserved(actual)
    for row in actual:
        assert (row["spans"], row["kept"]) == expected[row["text"]]


def test_sample_corpus_matches_brute_force(spark):
    docs = read_sample_table("documents")
    reference = reference_repeated_spans([row["text"] for row in docs], 400)
    expected = []
    for row in docs:
        (spans, remaining_bytes), size = reference[row["text"]], len(
            row["text"].encode()
        )
        remaining_text = decode_outside_spans(row["text"], spans)
        expected.append(
            (
                row["doc_id"],
                size,
                size - len(remaining_bytes),
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
                remaining_text,
            )
        )
    assert collect_sorted_rows(
        queries.repeated_passages(spark, get_data_folder("sf0.01"))
    ) == sorted(expected)


def test_report_has_remaining_text_as_last_column(spark, tmp_path):
    passage = generate_text(11, 200)[:400]
    short_passage = generate_text(12, 200)[:399]
    # Synthetic (input, remaining text) pairs. In the last two, the repeat starts and ends inside a multibyte character.
    cases = [
        (f"<{passage}>", "<>"),
        (f"[{passage}]", "[]"),
        (passage, ""),
        (f"<{short_passage}>", f"<{short_passage}>"),
        (f"[{short_passage}]", f"[{short_passage}]"),
        (None, ""),
        (f"oneé{passage}é1", "one1"),
        (f"twoũ{passage}è2", "two2"),
    ]
    texts = [text for text, _ in cases]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.repeated_passages(spark, str(tmp_path))
    assert report_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
    ]
    reference = reference_repeated_spans(texts, 400)
    expected = []
    for doc_id, (text, remaining_text) in enumerate(cases):
        (spans, remaining_bytes), size = reference[text], len((text or "").encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining_bytes),
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
                remaining_text,
            )
        )
    assert collect_sorted_rows(report_df) == expected


def test_removal_leaves_no_partial_utf8_characters(spark):
    passage = generate_text(8, 20)
    # In UTF-8, "é" shares its last byte with "ũ" and its first byte with "è".
    rows = [(1, f"oneé{passage}é1"), (2, f"twoũ{passage}è2"), (3, None), (4, "é")]
    trimmed_df = remove_repeats(make_documents(spark, rows), length=32, batches=1)
    assert collect_sorted_rows(trimmed_df) == [
        (1, "one1"),
        (2, "two2"),
        (3, None),
        (4, "é"),
    ]


def test_empty_table_has_no_repeats(spark):
    assert find_repeats(make_documents(spark, []), batches=2).count() == 0


def test_index_appends_across_sessions_and_ignores_incomplete_batch(spark, tmp_path):
    rows = list(enumerate(generate_overlapping_texts(45, seed=9)))
    open_index = lambda: SuffixIndex(spark, str(tmp_path), length=48, buckets=2)
    assert open_index().matches().count() == 0
    open_index().add(make_documents(spark, rows[:15]))
    next(tmp_path.glob("*/batch-*/matches/_SUCCESS")).unlink()
    level_sizes = [open_index().level_sizes]
    for start in range(0, 45, 9):
        open_index().add(make_documents(spark, rows[start : start + 9]))
        level_sizes.append(open_index().level_sizes)
    assert level_sizes == [[], [1], [2], [2, 1], [4], [4, 1]]
    with settings(spark, SORTED_BUCKET_SCAN_CONF):
        for merge_fn in (merge_scan, merge):
            assert not re.findall(
                "Exchange|Sort ", physical_plan(merge_fn(*open_index().levels()))
            )

    expected = reference_repeated_spans([text for _, text in rows], 48)
    spans_df = repeated_spans(make_documents(spark, rows), open_index().matches(), 48)
    actual = {row["key"]["id"]: row["spans"] for row in collect_dicts(spans_df)}
    assert actual == {
        doc_id: expected[text][0] for doc_id, text in rows if expected[text][0]
    }


@pytest.mark.parametrize(
    "text",
    [generate_text(10, 40_000), "a" * 250_000, "tic toc " * 30_000],
    ids=lambda text: text[:4],
)
def test_sparse_suffix_sample_covers_all_windows(spark, text):
    locations = [
        row["place"]
        for row in collect_dicts(
            sample_suffixes(make_documents(spark, [(1, text)]), 400)
        )
    ]
    assert (
        sum(location["windows"] * location["periods"] for location in locations)
        == len(text) - 399
    )
    assert len(locations) < len(text) / 150


@pytest.mark.parametrize("length", [101, 400])
def test_near_duplicates_are_resolved_in_first_pass(spark, monkeypatch, length):
    rng, texts = random.Random(length), []
    for i in range(120):
        words = generate_text(i % 30, 400, "ä b ç d e 日 \x00").split(" ")
        texts.append(
            " ".join("edit" if rng.random() < 0.01 else word for word in words)
        )
    original_table = Workspace.table
    unresolved_counts = []

    def table_spy(workspace, rows, *partition_by):
        stored_df = original_table(workspace, rows, *partition_by)
        if "found" in stored_df.columns:
            unresolved_counts.append(stored_df.filter("text IS NOT NULL").count())
        return stored_df

    monkeypatch.setattr(Workspace, "table", table_spy)
    actual = collect_dicts(
        find_repeats(make_documents(spark, enumerate(texts)), length, batches=1)
    )
    assert {
        row["text"]: (row["spans"], row["kept"]) for row in actual
    } == reference_repeated_spans(texts, length)
    assert max(unresolved_counts) < len(texts)
