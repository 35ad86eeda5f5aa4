import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from chicane.llm import queries
from chicane.llm.components import connected_components
from chicane.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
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
from tests.support import (
    get_data_folder,
    create_df,
    physical_plan,
    collect_sorted_rows,
    settings,
    written_frames,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def reference_near_duplicate_pairs(fingerprints, max_distance):
    items = list(fingerprints.items())
    return [
        (a, b)
        for a, hash_a in items
        for b, hash_b in items
        if ((hash_a ^ hash_b) % 2**64).bit_count() <= max_distance
    ]


def test_sample_corpus_matches_brute_force(spark):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_sample_table("documents")
    }
    roots = reference_connected_components(
        fingerprints, reference_near_duplicate_pairs(fingerprints, 2)
    )
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )
    assert (
        collect_sorted_rows(queries.near_duplicates(spark, get_data_folder("sf0.01")))
        == expected
    )


@pytest.mark.parametrize(
    ("distance", "crowd"), [(0, 1024), (1, 1), (2, 1024), (2, 1), (3, 2), (4, 1024)]
)
def test_linked_components_match_all_pairs_comparison(spark, distance, crowd):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            fingerprints.add(fingerprint - 2**63)
    fingerprints |= {rng.getrandbits(18) << 7 for _ in range(200)}
    edges = collect_sorted_rows(
        link_fingerprints(
            create_df(spark, "fingerprint bigint", zip(fingerprints)), distance, crowd
        )
    )
    expected = reference_near_duplicate_pairs(
        {fingerprint: fingerprint for fingerprint in fingerprints}, distance
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected)


def test_components_of_long_path_and_large_star_across_partitions(spark):
    path = random.Random(1).sample(range(-300, 300), 600)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 2000)),
        (7000, 7000),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), Workspace(spark) as workspace:
        edges_df = create_df(spark, "a bigint, b bigint", [*edges, (None, 1)])
        actual = collect_sorted_rows(
            connected_components(edges_df, workspace, edges_per_task=200)
        )
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, generate_text(1, 70_000)),
    (21, generate_text(1, 70_000).upper() + " more"),
    *[(30, generate_text(2, 50))] * 3,
    (30, generate_text(3, 50)),
    (None, generate_text(2, 50)),
    *[(None, generate_text(4, 50))] * 2,
]


def test_edge_case_rows_get_expected_groups(spark):
    components = [0, 0, 0, 3, 4, 5, 6, 20, 20, 30, 30, 30, 30, 30, None, None]
    expected = Counter(
        (doc_id, reference_simhash(text), root)
        for (doc_id, text), root in zip(EDGE_CASE_ROWS, components)
    )
    actual = collect_sorted_rows(
        near_duplicate_groups(
            with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
        )
    )
    assert (
        Counter(
            (doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in actual
        )
        == expected
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    deduplicated = collect_dicts(
        drop_near_duplicates(
            with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
        )
    )
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        [0, 3, 4, 5, 6, 20, 30, 30, None]
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_variants_are_not_broadcast_despite_small_fingerprint_size_estimate(spark):
    with Workspace(spark) as workspace:
        fingerprints_df = workspace.table(
            spark.range(1000).selectExpr("xxhash64(id) AS fingerprint")
        )
        assert "Broadcast" not in physical_plan(link_fingerprints(fingerprints_df))


def test_grouping_does_not_broadcast_corpus_sized_tables(spark):
    duplicates_df = make_documents(
        spark, [(doc_id, generate_text(doc_id // 2, 30)) for doc_id in range(20)]
    )
    with written_frames(spark) as written_dfs:
        groups_df = near_duplicate_groups(duplicates_df)
    assert not any("Broadcast" in physical_plan(df) for df in (*written_dfs, groups_df))
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (doc_id, doc_id // 2 * 2) for doc_id in range(20)
    ]


def test_connected_components_does_not_broadcast_edges(spark):
    edges_df = create_df(spark, "a bigint, b bigint", zip(range(12), range(1, 13)))
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), Workspace(spark) as workspace:
        with written_frames(spark) as written_dfs:
            roots_df = connected_components(edges_df, workspace, edges_per_task=8)
        plans = "".join(map(physical_plan, written_dfs))
        assert "Join" in plans and "Broadcast" not in plans
        assert collect_sorted_rows(roots_df) == [(node, 0) for node in range(1, 13)]
