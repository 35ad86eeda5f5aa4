"""Helpers for joining results back to documents with duplicate or null ids, and for joining on skewed keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.operators.keyed import BROADCAST_ROWS
from chicane.session import SHUFFLE_PARTITIONS

KEY_TYPE = "struct<id:bigint,hash:bigint>"
_LARGEST_ID = 2**63 - 1


def document_key() -> Column:
    """Build a join key shared only by rows with the same id and text. It sorts by id, nulls last."""
    doc_id = F.col("doc_id").cast("long")
    text = F.col("text")
    content_hash = F.xxhash64(doc_id.isNull(), text.isNull(), text)
    return F.struct(
        F.coalesce(doc_id, F.lit(_LARGEST_ID)).alias("id"), content_hash.alias("hash")
    )


def wrap_rows(documents: DataFrame, **columns: Column) -> DataFrame:
    """Nest each document in a ``row`` struct, so its column names cannot collide with the added ``columns``."""
    return documents.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unwrap_rows(
    df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing existing columns of the same name in place."""
    # Compute the results first; otherwise a name inside one of their lambdas could resolve to a column of ``row``.
    results = results or {}
    df = df.select(
        "row", *(value.alias(f"_result_{name}") for name, value in results.items())
    )
    result_columns = {name: F.col(f"_result_{name}") for name in results}
    row_columns = [
        result_columns.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *row_columns, *(value.alias(name) for name, value in result_columns.items())
    )


def broadcast_if_small(
    lookup: DataFrame, entries_per_row: Column | int = 1
) -> DataFrame:
    """Broadcast a materialized table if it has few entries in total, to avoid shuffling the document text.

    Runs a Spark job to sum ``entries_per_row``. Entries are assumed to be narrow.
    """
    total_entries = lookup.agg(F.sum(F.lit(entries_per_row))).first()[0] or 0
    return F.broadcast(lookup) if total_entries <= BROADCAST_ROWS else lookup


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint that the next join should be a sort-merge join, so neither side is broadcast.

    Spark estimates table size from compressed files, which are far smaller than the hash table it would build.
    """
    return df.hint("merge")


def salted_join(
    df: DataFrame, lookup: DataFrame, on: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join on a skewed key, salting it with a hash of ``spread_by`` to spread its rows across all partitions.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys avoid needless copies.
    """
    num_salts = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    salted_lookup = salted.select(on, "_salt").distinct().join(lookup, on)
    return salted.join(salted_lookup, [on, "_salt"], how).drop("_salt")
