"""Merkle trees over a document's paragraphs and sections, built with Spark SQL functions only.

A *paragraph* is a line. A *section* ends after a blank line, or after a paragraph whose hash falls in the
lowest eighth of the hash range. This is content-defined chunking, so an insertion does not shift later section
boundaries. Equal root hashes mean equal texts; when roots differ, only the differing sections need comparing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a higher-order function references it."""
    return F.transform(F.array(value), func)[0]


def _node_hash(node_type: str, content: Column) -> Column:
    """Hash the content prefixed with its node type, so a paragraph cannot collide with a section or a root."""
    return F.sha2(F.concat(F.lit(f"{node_type}:"), content), 256)


def _branch_hash(node_type: str, children: Column) -> Column:
    return _node_hash(node_type, F.array_join(children["hash"], ""))


def _paragraph_node(line: Column) -> Column:
    return F.struct(
        _node_hash("paragraph", line).alias("hash"), F.length(line).alias("n_chars")
    )


def _build_sections(paragraphs: Column) -> Column:
    count = F.size(paragraphs)

    def is_section_end(end: Column) -> Column:
        return (
            (end == count)
            | (paragraphs[end - 1]["n_chars"] == 0)
            | (paragraphs[end - 1]["hash"] < "2")
        )

    def build_section(first: Column, end: Column) -> Column:
        children = F.slice(paragraphs, first + 1, end - first)
        return F.struct(
            _branch_hash("section", children).alias("hash"),
            first.alias("first"),
            children.alias("paragraphs"),
        )

    def split_at(ends: Column) -> Column:
        return F.zip_with(
            F.slice(F.array_prepend(ends, 0), 1, F.size(ends)), ends, build_section
        )

    return _evaluate_once(
        F.filter(F.sequence(F.lit(1), count), is_section_end), split_at
    )


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree as a struct of ``root`` (a hex SHA-256) and ``sections``.

    Each section has a ``hash``, the zero-based index of its ``first`` paragraph, and ``paragraphs`` with ``hash``
    and ``n_chars``. Null text is treated as empty, and empty text has one empty paragraph.
    """
    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), _paragraph_node
    )
    return _evaluate_once(
        _evaluate_once(paragraphs, _build_sections),
        lambda sections: F.struct(
            _branch_hash("root", sections).alias("root"), sections.alias("sections")
        ),
    )


def _distinct_leaves(tree: Column) -> Column:
    """Return distinct paragraphs as ``length:hash`` strings, since Spark intersects atomic types in linear time."""
    paragraphs = F.flatten(tree["sections"]["paragraphs"])
    return F.array_distinct(
        F.transform(
            paragraphs, lambda leaf: F.concat_ws(":", leaf["n_chars"], leaf["hash"])
        )
    )


def _total_leaf_weight(leaves: Column) -> Column:
    return F.aggregate(
        leaves,
        F.lit(0.0),
        lambda total, leaf: total + F.substring_index(leaf, ":", 1).cast("int") + 1,
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the Dice coefficient of two trees' distinct paragraphs, weighted by length including the newline.

    The result is 1 if the roots are equal, and 0 if no paragraph is shared.
    """

    def dice_coefficient(pair: Column) -> Column:
        return (
            2
            * _total_leaf_weight(F.array_intersect(pair[0], pair[1]))
            / (_total_leaf_weight(pair[0]) + _total_leaf_weight(pair[1]))
        )

    return F.when(tree["root"] == other["root"], 1.0).otherwise(
        _evaluate_once(
            F.array(_distinct_leaves(tree), _distinct_leaves(other)), dice_coefficient
        )
    )


def _unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes whose hash does not appear in the other version of the same document."""
    other_version = nodes.selectExpr(
        "doc_id AS other_id", "hash AS other_hash", "NOT added AS other_side"
    ).distinct()
    return nodes.join(
        other_version,
        F.expr("doc_id <=> other_id AND hash = other_hash AND added = other_side"),
        "left_anti",
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the paragraphs that differ between two corpus versions, each with ``doc_id`` and ``tree`` columns.

    The result has ``doc_id``, ``change`` (removed or added), and the ``section``, ``paragraph`` and ``n_chars``
    from the version containing the paragraph. Only roots and sections missing from the other version are
    expanded, and no text is read. Moved paragraphs are not reported. A document present in only one version is
    reported in full. Rows with the same id, including null, are compared as one document.
    """
    versions = before.selectExpr("doc_id", "tree", "false AS added").union(
        after.selectExpr("doc_id", "tree", "true")
    )
    roots = versions.withColumn("hash", F.col("tree.root"))
    sections = _unmatched_nodes(roots).select(
        "doc_id", "added", F.posexplode("tree.sections").alias("section", "node")
    )
    paragraphs = (
        _unmatched_nodes(sections.withColumn("hash", F.col("node.hash")))
        .select(
            "doc_id",
            "added",
            "section",
            "node.first",
            F.posexplode("node.paragraphs").alias("place", "leaf"),
        )
        .withColumn("hash", F.col("leaf.hash"))
    )
    return _unmatched_nodes(paragraphs).select(
        "doc_id",
        F.when(F.col("added"), "added").otherwise("removed").alias("change"),
        "section",
        (F.col("first") + F.col("place")).alias("paragraph"),
        "leaf.n_chars",
    )
