import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chicane.llm import queries
from chicane.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from chicane.llm.token_counts import SegmentTree, count_tokens, encode_pending
from chicane.llm.tokenizing import DEFAULT_TOKENIZER, Encoder, distribute_encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import get_data_folder, create_df, collect_sorted_rows

TOKENIZER_JSON = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text(
    encoding="utf-8"
)
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
SMALL_CACHE_ENCODER = Encoder(TOKENIZER_JSON, cache_bytes=200)
FRAGMENTS = [
    *"   \n\t\r\x1c\x85\xa0 　.'s1é日😀\x00",
    "the",
    "ing",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


def reference_token_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.none() | TEXTS, max_size=5))
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = SMALL_CACHE_ENCODER.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == [
        reference_token_ids(text) for text in texts
    ]


def test_character_before_space_does_not_create_false_boundary():
    texts = [f"a{chr(code_point)}  b{chr(code_point)} " for code_point in range(0x3100)]
    assert SMALL_CACHE_ENCODER.encode(pa.array(texts))[0].tolist() == [
        token_id for text in texts for token_id in reference_token_ids(text)
    ]


def test_rejects_tokenizer_incompatible_with_per_word_encoding(spark):
    with pytest.raises(ValueError, match="byte-level"):
        distribute_encoder(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@given(
    TEXTS,
    st.lists(
        st.tuples(st.integers(-2, 90), st.integers(-1, 30), TEXTS, st.booleans()),
        max_size=8,
    ),
)
@settings(deadline=None, max_examples=400)
def test_segment_tree_stays_consistent_after_arbitrary_edits(text, edits):
    tree = SegmentTree.of(text, None, size=4)
    for start, length, replacement, encode_now in edits:
        tree.replace(start, length, replacement, size=4)
        text = (
            text[: max(start, 0)] + replacement + text[max(start, 0) + max(length, 0) :]
        )
        if encode_now:
            encode_pending([tree], SMALL_CACHE_ENCODER)
    encode_pending([tree], SMALL_CACHE_ENCODER)
    assert (tree.text, tree.chars[1], tree.tokens[1]) == (
        text,
        len(text),
        len(reference_token_ids(text)),
    )


def test_stored_trees_reencode_only_around_edits(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 50_000)),
        *[(1, generate_text(2, 500))] * 2,
    ]
    count_tokens(with_conflicting_columns(make_documents(spark, rows))).write.parquet(
        str(tmp_path / "counted")
    )
    stored_df = spark.read.parquet(str(tmp_path / "counted"))
    assert set(collect_sorted_rows(stored_df, "text", "n_tokens")) == {
        (text, len(reference_token_ids(text))) for _, text in rows
    }

    edits = F.expr(
        "array(struct(900, 3, ' new words'), NULL, struct(NULL, 1, CAST(NULL AS string)))"
    )
    actual = collect_dicts(
        count_tokens(
            stored_df.withColumn("old", F.col("text")), edits, tree=F.col("token_tree")
        )
    )
    assert len(actual) == len(rows)
    assert_conflicting_columns_preserved(actual)
    for row in actual:
        old_text = row["old"] or ""
        assert row["text"] == (old_text[:900] + " new words" + old_text[903:])[1:]
        assert (row["n_tokens_before"], row["n_tokens"]) == (
            len(reference_token_ids(old_text)),
            len(reference_token_ids(row["text"])),
        )
        assert row["n_reencoded"] < 900


def test_stored_tree_counts_are_reused_unless_text_length_differs(spark):
    tree = F.expr("struct(array(0, 5), array(0, 99))")
    counts_df = count_tokens(
        make_documents(spark, [(1, "hello"), (2, "hello world")]), tree=tree
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [(1, 99), (2, 2)]


def validated_sequence_lengths(packed):
    """Return the length of each sequence after asserting that it has no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length or 0
    return list(sequence_lengths.values())


def test_sample_corpus_is_chunked_correctly_and_packed_efficiently(spark):
    expected = []
    for row in read_sample_table("documents"):
        ids = np.array([*reference_token_ids(row["text"]), 2], "<u4")
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            expected.append(
                (
                    row["doc_id"],
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end]),
                )
            )
    packed_table = queries.packed_sequences(spark, get_data_folder("sf0.01")).toArrow()
    assert collect_sorted_rows(
        packed_table, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    sequence_lengths = validated_sequence_lengths(packed_table)
    assert (
        max(sequence_lengths) == 1024
        and len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 1024
    )


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(3, 20_000)),
        (8, "a" + " a" * 14),
        (9, "a" + " a" * 15),
    ]
    packed_df = pack_chunks(
        tokenize_and_chunk(
            with_conflicting_columns(make_documents(spark, rows * 2)),
            end_id=2,
            capacity=16,
        ),
        16,
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    restored = defaultdict(list)
    chunks = collect_sorted_rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    )
    for doc_id, _, sequence_id, offset, length in chunks[::2]:
        restored[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    assert restored == {
        doc_id: [*reference_token_ids(text), 2] for doc_id, text in rows
    }


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit([7, 5, 4, 3, 1, 0], 10) == ([0, 1, 1, 0, 1, 1], [0, 0, 5, 7, 9, 10])


def test_underfull_bins_are_merged_across_groups(spark):
    chunk_lengths = random.Random(1).choices(range(1, 40), k=600)
    packed_df = pack_chunks(
        with_conflicting_columns(create_df(spark, "length bigint", zip(chunk_lengths))),
        1000,
        group_size=10,
    )
    sequence_lengths = validated_sequence_lengths(packed_df)
    assert (
        sum(sequence_lengths) == sum(chunk_lengths)
        and max(sequence_lengths) <= 1000
        and len(sequence_lengths) <= sum(chunk_lengths) / 1000 + 3
    )
    assert_conflicting_columns_preserved(collect_dicts(packed_df))


def test_packing_terminates_when_no_bins_can_be_merged(spark):
    packed_df = pack_chunks(
        create_df(spark, "length bigint", zip([60] * 20 + [None, 0, 250])),
        100,
        group_size=8,
    )
    assert (
        sorted(filter(None, validated_sequence_lengths(packed_df))) == [60] * 20 + [250]
        and packed_df.count() == 23
    )


def test_empty_tables_have_no_counts_or_sequences(spark):
    assert collect_sorted_rows(count_tokens(make_documents(spark, []))) == []
    assert (
        collect_sorted_rows(
            pack_chunks(tokenize_and_chunk(make_documents(spark, []), end_id=2))
        )
        == []
    )
