"""Helpers for building small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_folder, create_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "hash",
    "data",
    "item",
    "bin",
    "stratum",
    "draw",
    "guess",
    "counted",
    "_salt",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "42 ...",
    "x",
    "two words",
    "Ünï ÇÖDÉ 😀 日本語  \x00 end",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "th er on an re he in ed nd ha at en es"
) -> str:
    """Generate random text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    separators = [" "] * 24 + [". ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        + rng.choice(separators)
        for _ in range(num_words)
    ).strip()


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_sample_table(name: str) -> list[dict]:
    return pq.read_table(f"{get_data_folder('sf0.01')}/{name}.parquet").to_pylist()
