from pathlib import Path
from string import ascii_letters

import pytest

import corpus_pipeline
from chicane.llm.workspace import Workspace, materialize_output
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_dicts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, physical_plan, collect_sorted_rows, written_frames

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_transforms_previous_stage_output(spark):
    passage = generate_text(100, 120)
    long_text = generate_text(101, 20_000)
    texts = {doc_id: generate_text(doc_id, 60) for doc_id in range(30)}
    texts |= {
        30: None,
        31: "",
        32: "1 2 3",
        33: texts[0],
        34: long_text,
        35: long_text + " more",
    }
    texts |= {
        36: f"{generate_text(36, 200)}<{passage}>",
        37: f"[{passage}]{generate_text(37, 200)}",
        None: generate_text(38, 60),
    }
    rows = [
        (doc_id, text, "en", "a" if doc_id == 34 else "b", None)
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            DOCUMENT_SCHEMA,
            [*rows, rows[1], (39, generate_text(39, 60), None, None, 1)],
        )
    )

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize_output(stage(spark, docs_df, ""), name)
        stage_outputs.append(collect_dicts(docs_df))
        assert docs_df.dtypes == input_df.dtypes or name == "best_fit_packing"
    identified, deduplicated, trimmed, mixed, packed = stage_outputs
    sorted_ids = lambda records: sorted((row["doc_id"] for row in records), key=str)

    assert set(sorted_ids(identified)) == {*texts, 39} - {30, 31, 32}
    assert sorted_ids(deduplicated) == sorted(
        {*texts, 39} - {30, 31, 32, 33, 35}, key=str
    )
    expected_texts = texts | {
        36: f"{generate_text(36, 200)}<>",
        37: f"[]{generate_text(37, 200)}",
        39: generate_text(39, 60),
    }
    assert sorted_ids(trimmed) == sorted_ids(deduplicated)
    assert all(
        (row["text"], row["n_chars"])
        == (expected_texts[row["doc_id"]], len(expected_texts[row["doc_id"]]))
        for row in trimmed
    )
    assert sorted_ids(mixed).count(1) == 3 and sorted_ids(mixed).count(34) == 1
    assert_conflicting_columns_preserved(mixed)
    assert sorted_ids(row for row in packed if row["piece"] == 0) == sorted_ids(mixed)


def test_removes_repeats_by_word_or_byte_threshold_and_keeps_short_phrases(spark):
    many_words = " ".join(f"w{n:03}" for n in range(51))
    many_bytes = generate_text(1, 99).replace(" ", "_")
    phrase = generate_text(2, 48)
    assert len(many_words) < len(phrase) < 400 < len(many_bytes)
    texts = [
        f"{marker}{many_words}{marker}{many_bytes}{marker}{phrase}{marker}"
        for marker in "<>"
    ]
    docs_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, text, "en", "a", 0)
            for doc_id, text in enumerate([*texts, many_bytes])
        ],
    )
    trimmed_df = corpus_pipeline.remove_repeated_passages(spark, docs_df, "")
    assert collect_sorted_rows(trimmed_df, "text") == [
        (f"{marker * 3}{phrase}{marker}",) for marker in "<>"
    ]


def test_removes_repeats_of_at_least_51_short_words(spark):
    # These letter and number sequences are synthetic test data.
    shortest = " ".join(ascii_letters[:51])
    longer = " ".join(str(n) for n in range(100, 162))
    phrase = " ".join(str(n) for n in range(10, 60))
    assert [
        (len(passage.split()), len(passage)) for passage in (shortest, longer, phrase)
    ] == [(51, 101), (62, 247), (50, 149)]
    texts = [
        f"{marker}{shortest}{marker}{longer}{marker}{phrase}{marker}" for marker in "<>"
    ]
    docs_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, text, "en", "a", 0)
            for doc_id, text in enumerate([*texts, shortest])
        ],
    )
    trimmed_df = corpus_pipeline.remove_repeated_passages(spark, docs_df, "")
    assert collect_sorted_rows(trimmed_df, "text") == [
        (f"{marker * 3}{phrase}{marker}",) for marker in "<>"
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    create_df(spark, DOCUMENT_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_workspace_cleans_up_only_its_own_tables_on_failure(spark):
    output_df = materialize_output(spark.range(3), "lasting")
    with pytest.raises(ZeroDivisionError), Workspace(spark) as workspace:
        workspace.table(output_df)
        workspace_dir = Path(workspace.new_path()).parent
        assert workspace_dir.exists()
        raise ZeroDivisionError
    assert not workspace_dir.exists() and output_df.count() == 3


def test_near_duplicate_search_does_not_broadcast(spark):
    docs_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, generate_text(doc_id % 3, 60), "en", "a", None)
            for doc_id in range(6)
        ],
    )
    with written_frames(spark) as written_dfs:
        deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs_df, "")
    [search_plan] = [
        plan for plan in map(physical_plan, written_dfs) if "wildcard" in plan
    ]
    assert "Broadcast" not in search_plan
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (1,), (2,)]
