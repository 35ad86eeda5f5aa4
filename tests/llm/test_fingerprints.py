import hashlib

import pytest
from pyspark.sql import functions as F

from chicane.llm.fingerprints import tree_similarity, locate_edits, merkle_tree
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, physical_plan, collect_sorted_rows


def reference_merkle_root(text):
    hash_node = lambda node_type, content: hashlib.sha256(
        f"{node_type}:{content}".encode()
    ).hexdigest()
    sections = [""]
    for line in (text or "").split("\n"):
        sections[-1] += hash_node("paragraph", line)
        if not line or hash_node("paragraph", line) < "2":
            sections.append("")
    return hash_node(
        "root",
        "".join(hash_node("section", section) for section in sections if section),
    )


def build_merkle_trees(spark, rows):
    return with_conflicting_columns(make_documents(spark, rows)).withColumn(
        "tree", merkle_tree("text")
    )


def test_merkle_roots_match_reference_and_differ_for_distinct_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "ab",
        generate_text(1, 300),
        generate_text(2, 400_000),
    ]
    trees_df = build_merkle_trees(spark, enumerate(texts))
    roots = [row["root"] for row in collect_dicts(trees_df.select("tree.root"))]
    assert roots == [reference_merkle_root(text) for text in texts]
    assert roots[0] == roots[1] and len(set(roots)) == len(texts) - 1
    assert "Python" not in physical_plan(trees_df)


def test_insertion_changes_only_enclosing_section_hash(spark):
    text = generate_text(3, 10_000)
    before, after = collect_dicts(
        build_merkle_trees(spark, [(1, text), (2, f"A new opening.\n{text}")]).select(
            "tree.sections.hash"
        )
    )
    assert (
        len(before["hash"]) > 20 and len(set(before["hash"]) - set(after["hash"])) <= 1
    )


def test_tree_similarity_is_weighted_paragraph_overlap(spark):
    long_text = generate_text(4, 400_000)
    pairs = [
        (None, ""),
        ("abc\nd", "abc\nd"),
        ("abc\nd", "abc\nxyz"),
        ("abc", "abd"),
        ("", "a"),
        (long_text, long_text + "!"),
    ]
    score_col = tree_similarity(merkle_tree("one"), merkle_tree("other")).alias("score")
    scores = [
        row["score"]
        for row in collect_dicts(
            create_df(spark, "one string, other string", pairs).select(score_col)
        )
    ]
    assert (
        scores == pytest.approx([1, 1, 2 * 4 / (6 + 8), 0, 0, 1], abs=1e-3)
        and scores[-1] < 1
    )


def test_locates_edits_by_paragraph(spark):
    lines = [f"line {number}" for number in range(60)]
    edited_lines = [*lines[:10], "rewritten", *lines[11:40], *lines[41:], "closing"]
    before_df = build_merkle_trees(
        spark,
        [
            (1, "\n".join(lines)),
            (2, "same"),
            (2, "same"),
            (3, "gone"),
            (None, "a\nb"),
            (5, "x\ny"),
        ],
    )
    after_df = build_merkle_trees(
        spark,
        [
            (1, "\n".join(edited_lines)),
            (2, "same"),
            (4, None),
            (None, "a\ncc"),
            (5, "y\nx"),
        ],
    )
    assert collect_sorted_rows(
        locate_edits(before_df, after_df), "doc_id", "change", "paragraph", "n_chars"
    ) == [
        (None, "added", 1, 2),
        (None, "removed", 1, 1),
        (1, "added", 10, 9),
        (1, "added", 59, 7),
        (1, "removed", 10, 7),
        (1, "removed", 40, 7),
        (3, "removed", 0, 4),
        (4, "added", 0, 0),
    ]
    assert locate_edits(before_df, before_df).count() == 0
    assert (
        locate_edits(
            build_merkle_trees(spark, []), after_df.filter(F.col("doc_id") == 2)
        ).count()
        == 1
    )
