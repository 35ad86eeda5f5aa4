import math
from collections import Counter, defaultdict

import pytest

from chicane.llm import queries
from chicane.llm.mixing import plan_mix, explode_copies
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_dicts,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import get_data_folder, create_df, physical_plan, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 3 * sizes[source]
            for source, weight in uncapped.items()
            if weight * scale > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


def assert_balanced(rows, weights):
    """Assert that each source has the expected target size and is sampled to within half its largest document of it."""
    rows_by_source = defaultdict(list)
    for row in rows:
        assert (
            row["size"] == len((row["text"] or "").encode().split())
            and 0 <= row["copies"] <= 3
        )
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes, weights).items():
        source_rows = rows_by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row["copies"] * row["size"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
    return rows_by_source


def test_sample_sources_reach_targets_without_python_udfs(spark):
    docs_by_id = {row["doc_id"]: row for row in read_sample_table("documents")}
    mixed_df = queries.source_mix(spark, get_data_folder("sf0.01"))
    rows = [docs_by_id[row["doc_id"]] | row for row in collect_dicts(mixed_df)]
    source_names = sorted({row["source"] for row in rows})
    assert len(rows) == len(docs_by_id) and all(
        row["taken"] == row["copies"] * row["size"] for row in rows
    )
    assert_balanced(rows, {name: i % 3 + 1 for i, name in enumerate(source_names)})
    assert "Python" not in physical_plan(mixed_df) and "Arrow" not in physical_plan(
        mixed_df
    )


def test_edge_case_sources_get_exponential_rates_regardless_of_partitioning(spark):
    doc_counts = {"large": 300, "grown": 60, "capped": 5, "unwanted": 10, None: 40}
    rows = [
        (n, generate_text(n, 1 + n * 7 % 90), source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [
        (None, generate_text(1, 30_000), "large"),
        rows[3],
        (1, None, "grown"),
        (2, " ", "wordless"),
    ]
    weights = {
        "large": 2,
        "grown": 0.3,
        "capped": 5,
        "unwanted": 0,
        None: 0.02,
        "wordless": 9,
    }
    weights_df = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [
            *(item for item in weights.items() if item[1]),
            ("absent", 4),
            ("large", None),
        ],
    )

    plan_df = plan_mix(
        with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows)), weights_df
    )
    actual = collect_dicts(plan_df)
    assert len(actual) == len(rows)
    assert_conflicting_columns_preserved(actual)
    rows_by_source = assert_balanced(actual, weights)
    for source_rows in (
        rows_by_source["large"],
        rows_by_source["grown"],
        rows_by_source[None],
    ):
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], abs=0.25
        )
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in source_rows
            if row["size"] and row["rate"] < 3
        ]
        assert min(tilts) == pytest.approx(max(tilts))
        assert all(abs(row["copies"] - row["rate"]) < 1 for row in source_rows)

    exploded_df = explode_copies(
        plan_mix(
            create_df(spark, DOCUMENT_SCHEMA, rows[::-1]).repartition(5), weights_df
        )
    )
    expected = Counter(
        (row["doc_id"], row["source"], copy)
        for row in actual
        for copy in range(row["copies"])
    )
    assert (
        Counter(collect_sorted_rows(exploded_df, "doc_id", "source", "copy"))
        == expected
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources_df = create_df(
        spark, "source string", zip([None, "😀", "￿", "b", "B", "", "b"])
    )
    assert dict(collect_sorted_rows(queries.cycling_weights(sources_df))) == {
        "": 1,
        "B": 2,
        "b": 3,
        "￿": 1,
        "😀": 2,
        None: 3,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_corpus_without_words_is_not_resampled(spark, rows):
    plan_df = plan_mix(
        create_df(spark, DOCUMENT_SCHEMA, rows), create_df(spark, WEIGHTS_SCHEMA, [])
    )
    assert collect_sorted_rows(plan_df, "target", "copies") == [(0.0, 1)] * len(rows)
