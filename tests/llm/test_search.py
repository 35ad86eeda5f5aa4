import math
import random

import numpy as np
import pytest

from chicane.llm import queries
from chicane.llm.bit_slices import to_slices, values_at, weighted_sums
from chicane.llm.search import build_index, quantise, top_k
from tests.llm.corpora import read_sample_table, with_conflicting_columns
from tests.support import get_data_folder, physical_plan, collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_knn(rows, is_query, k, exclude_self=True):
    vectors = [
        (vec_id, tuple(math.floor(256 * x) for x in vector)) for vec_id, vector in rows
    ]
    result = []
    for query_id, query in sorted({row for row in vectors if is_query(row[0])}):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id or not exclude_self
        )
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return result


def test_sample_nearest_neighbours_match_brute_force(spark):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_sample_table("embeddings")
    ]
    result_df = queries.nearest_vectors(spark, get_data_folder("sf0.01"))
    assert collect_sorted_rows(result_df) == reference_knn(
        rows, lambda vec_id: vec_id % 50 == 0, 5
    )
    assert not any(
        node in physical_plan(result_df)
        for node in ("Cartesian", "NestedLoop", "Broadcast")
    )


@pytest.mark.parametrize(
    ("attributes", "largest"), [(1, 1), (8, 255), (13, 256), (64, 2**20)]
)
def test_bit_sliced_weighted_sums_match_inner_products(attributes, largest):
    rng = np.random.default_rng(attributes)
    values = rng.integers(0, largest, (attributes, 70), endpoint=True)
    weights = rng.integers(-largest, largest, (5, attributes), endpoint=True)
    values[:, 0], weights[0], weights[1], weights[2] = largest, largest, -largest, 0
    sums, bias = weighted_sums(to_slices(values), weights)
    actual = (
        values_at(sums, *np.indices((5, 70)).reshape(2, -1)).astype(np.int64) - bias
    )
    assert actual.tolist() == (weights @ values).ravel().tolist()


@pytest.mark.parametrize("skip_own", [True, False])
def test_ties_and_edge_case_vectors_match_brute_force_across_blocks(spark, skip_own):
    rng = random.Random(1)
    valid_rows = [
        (
            n - 20,
            [rng.choice([-0.5, 0.0, 0.003, 0.5]) for _ in range(rng.choice([2, 3, 3]))],
        )
        for n in range(200)
    ]
    valid_rows += [
        valid_rows[0],
        valid_rows[1],
        (300, []),
        (305, [-4e6, 4e6, 1.0]),
        (310, [0.5] * 20),
    ]
    rng.shuffle(valid_rows)
    invalid_rows = [
        (400, None),
        (405, [1.0, None]),
        (410, [math.nan]),
        (415, [math.inf]),
        (420, [1e30]),
        (None, [9.0]),
    ]
    vectors_df = quantise(
        with_conflicting_columns(
            spark.createDataFrame(valid_rows + invalid_rows, EMBEDDING_SCHEMA)
        )
    )
    result_df = top_k(
        build_index(vectors_df, block_rows=17),
        vectors_df.filter("vec_id % 5 = 0"),
        4,
        skip_own,
        block_queries=9,
    )
    assert collect_sorted_rows(result_df) == reference_knn(
        valid_rows, lambda vec_id: vec_id % 5 == 0, 4, skip_own
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-1.0])]], ids=["none", "one", "two"]
)
def test_returns_all_candidates_when_fewer_than_k(spark, rows):
    vectors_df = quantise(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    assert collect_sorted_rows(
        top_k(build_index(vectors_df), vectors_df, 5)
    ) == reference_knn(rows, lambda vec_id: True, 5)
