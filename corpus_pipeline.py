"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. Every stage except
the last preserves its input columns. All stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.llm import mixing, packing, repeats, simhash
from chicane.llm.joins import unwrap_rows, wrap_rows
from chicane.llm.language import UNDETERMINED, fit_language_model
from chicane.llm.queries import END_OF_DOCUMENT, cycling_weights, read_table
from chicane.llm.workspace import materialize_output

MIN_LANGUAGE_SCORE = 0.5
PASSAGE_WORDS = 50
# Lower bound on passage size: PASSAGE_WORDS + 1 single-byte words separated by spaces.
MIN_PASSAGE_BYTES = 2 * PASSAGE_WORDS + 1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language probability is below ``MIN_LANGUAGE_SCORE``.

    The model is trained on documents with a ``lang`` label. If there are none, only documents without letters
    are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = model.identify(wrap_rows(docs, text=F.col("text")))
    return unwrap_rows(
        predictions_df.filter(
            (F.col("lang_pred") != UNDETERMINED)
            & (F.col("score") >= MIN_LANGUAGE_SCORE)
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of more than 50 words or at least 400 bytes, keeping shorter common phrases.

    Recomputes ``n_chars`` and drops documents that end up empty.
    """

    def is_passage(text: Column) -> Column:
        return (F.octet_length(text) >= repeats.MIN_LENGTH) | (
            mixing.word_count(text) > PASSAGE_WORDS
        )

    deduplicated_df = repeats.remove_repeats(docs, MIN_PASSAGE_BYTES, only=is_passage)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long")).filter(
        "n_chars > 0"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights."""
    wrapped_df = wrap_rows(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
    )
    return unwrap_rows(
        mixing.explode_copies(mixing.plan_mix(wrapped_df, cycling_weights(docs)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its token ``ids`` and position in a packed sequence."""
    chunks_df = packing.tokenize_and_chunk(docs, END_OF_DOCUMENT)
    return packing.pack_chunks(chunks_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_output(stage(spark, docs, sf_dir), name)
    return docs
