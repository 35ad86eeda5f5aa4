"""Corpus jobs with their production settings. Each takes a Spark session and a directory of input tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.llm import (
    mixing,
    packing,
    repeats,
    search,
    simhash,
    warc_reading,
    warc_writing,
)
from chicane.llm.language import fit_language_model
from chicane.llm.quality import fit_quality_model
from chicane.llm.text_statistics import text_statistics
from chicane.llm.workspace import materialize_output
from chicane.operators.ordering import write_in_order
from chicane.scratch import scratch_path

QUALITY_THRESHOLD = 0.7
END_OF_DOCUMENT = 2
QUERY_EVERY = 50
NEIGHBOURS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def cycling_weights(documents: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code-point order, nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .withColumn("unnamed", F.col("source").isNull())
    )
    numbered = write_in_order(
        sources,
        ["unnamed", "source"],
        scratch_path(documents.sparkSession, "sources"),
        "number",
    )
    return numbered.select("source", ((F.col("number") - 1) % 3 + 1).alias("weight"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on three of four folds."""
    held_out = in_fold(2, 4)
    documents = read_table(spark, data_dir, "documents")
    statistics = materialize_output(
        documents.select("doc_id", text_statistics("text").alias("statistics")),
        "statistics",
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    model = fit_quality_model(statistics.join(labels, "doc_id"))
    scored = statistics.select(
        "doc_id",
        held_out.alias("held_out"),
        model.probability("statistics").alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on four of five folds."""
    held_out = in_fold(0, 5)
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~held_out))
    return model.identify(
        documents.select("doc_id", held_out.alias("held_out"), "text")
    ).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences, and return each chunk's position and checksum."""
    chunks = packing.tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), END_OF_DOCUMENT
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when sources are mixed by ``cycling_weights``."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    plan = mixing.plan_mix(documents, cycling_weights(documents))
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate spans of 400 bytes or more. Return each document's removal counts and remaining ``text``.

    ``n_bytes`` is the original size, and null text is treated as empty. The counts and digest are byte-exact,
    while ``text`` also drops the rest of any character that a span only partly covers.
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    with_spans = repeats.find_repeats(documents).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return repeats.remove_spans(with_spans).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "text",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's capture."""
    path = scratch_path(spark, "archives")
    warc_writing.write_archives(
        read_table(spark, data_dir, "pages"), path, datetime.now(UTC)
    )
    # Join the pages directly from the archives to avoid writing a second copy to disk.
    records = warc_reading.read_records(spark, path)
    links = materialize_output(
        warc_reading.record_links(records), "links", partition_by=["record_type"]
    )
    page_id = warc_reading.metadata_field("metadata", warc_writing.PAGE_ID_FIELD).cast(
        "long"
    )
    payload = F.col("response.payload")
    payload_columns = {
        "payload_bytes": F.octet_length(payload).cast("long"),
        "payload_digest": warc_writing.base32(F.sha1(payload)),
    }
    captures = warc_reading.assemble_captures(records, links).withColumns(
        payload_columns
    )
    captures = captures.select(
        "record_id",
        "record_type",
        "refers_to",
        page_id.alias("page_id"),
        *payload_columns,
    )
    resolved = warc_reading.resolve_revisits(
        materialize_output(captures, "captures"), "page_id", *payload_columns
    )
    return resolved.select(
        "page_id",
        *(F.coalesce(f"original.{name}", name).alias(name) for name in payload_columns),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top five other embeddings by quantised inner product."""
    vectors = search.quantise(read_table(spark, data_dir, "embeddings"))
    index = materialize_output(search.build_index(vectors), "index")
    return search.top_k(
        index, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )
