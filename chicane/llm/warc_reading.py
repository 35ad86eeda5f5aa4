"""Read WARC archives and assemble their records into one nested row per capture."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chicane.llm.batches import text_buffer
from chicane.llm.joins import salted_join

DAMAGED = "damaged"
_CAPTURE_TYPES = ("response", "revisit", "resource")
_AUXILIARY_TYPES = ("request", "metadata")
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "stated_digest": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
# Maps WARC header fields to column names.
_HEADER_COLUMNS = {
    "warc-type": "record_type",
    "warc-record-id": "record_id",
    "warc-date": "date",
    "warc-target-uri": "target_uri",
    "warc-refers-to": "refers_to",
    "warc-payload-digest": "stated_digest",
}
_BLANK_LINE = b"\r\n\r\n"
_HEADER = re.compile(rb"WARC/1\.[01]\r\n(?:[^\r\n]++\r\n)++\r\n")
_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t]*\r$")
_BYTES_PER_BATCH = 1 << 22


def split_records(chunks: Iterable[bytes]) -> Iterator[tuple[bytes | None, bytes]]:
    """Yield ``(header, block)`` for each record in a byte stream. Malformed data has a header of None."""
    buffer = bytearray()
    for chunk in chain(chunks, [None]):
        buffer += chunk or b""
        consumed = search_pos = 0
        while header := _HEADER.search(buffer, search_pos):
            length_match = _LENGTH.search(header[0])
            end = header.end() + int(length_match[1]) if length_match else 0
            if end + len(_BLANK_LINE) > len(buffer) and chunk is not None:
                break
            search_pos = header.start() + 1
            if length_match and buffer.startswith(_BLANK_LINE, end):
                if skipped := buffer[consumed : header.start()].strip():
                    yield None, bytes(skipped)
                yield bytes(header[0]), bytes(buffer[header.end() : end])
                consumed = search_pos = end + len(_BLANK_LINE)
        del buffer[:consumed]
    if buffer.strip():
        yield None, bytes(buffer.strip())


def _parse_record(header: bytes | None, block: bytes) -> dict:
    row: dict = {"record_type": DAMAGED, "concurrent_to": []}
    unfolded = re.sub(r"\r\n[ \t]+", " ", (header or b"").decode(errors="replace"))
    for line in unfolded.split("\r\n"):
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if name in _HEADER_COLUMNS:
            row[_HEADER_COLUMNS[name]] = value
        elif name == "warc-concurrent-to":
            row["concurrent_to"].append(value)
        elif name == "content-type" and value.lower().startswith("application/http"):
            http_head, _, block = block.partition(_BLANK_LINE)
            row["http_head"] = http_head.decode(errors="replace")
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    return row | {
        "payload": block,
        "payload_bytes": len(block),
        "payload_digest": digest,
    }


def _file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield ``(file, bytes)`` chunks by concatenating each batch's consecutive rows from the same file."""
    for batch in batches:
        data, offsets = text_buffer(batch["content"])
        runs, start = pc.run_end_encode(batch["file"]), 0
        for file, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield file, data[offsets[start] : offsets[end]].tobytes()
            start = end


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for file, chunks in groupby(_file_chunks(batches), itemgetter(0)):
        for header, block in split_records(map(itemgetter(1), chunks)):
            rows.append(_parse_record(header, block) | {"file": file})
            batch_bytes += len(header or b"") + len(block)
            if batch_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of ``.warc.gz`` and ``.warc`` files as one row per record. Each file is read by a single task.

    Gzip files, compressed whole or per record, are streamed and can be any size. Uncompressed files are loaded fully
    into memory. HTTP messages are split into ``http_head`` and ``payload``, which is left as transferred.
    ``payload_digest`` is the base32 SHA-1 of the bytes read, and ``stated_digest`` is the digest from the header.
    Malformed data becomes a row of type ``damaged``, and parsing resumes at the next record.
    """
    file_col = F.col("_metadata.file_name").alias("file")
    # Gzip files are not splittable, so all of a file's blank-line-delimited chunks reach one task, in order.
    gzip_df = spark.read.text(
        path, lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    gzip_df = gzip_df.select(
        file_col,
        F.concat(F.col("value").cast("binary"), F.lit(_BLANK_LINE)).alias("content"),
    )
    uncompressed_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc"
    ).select(file_col, "content")
    return gzip_df.union(uncompressed_df).mapInArrow(
        _parse_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def record_links(records: DataFrame) -> DataFrame:
    """Select each record's id, type and ``concurrent_to``, plus ``content`` for request and metadata records."""
    text = F.make_valid_utf8(F.col("payload").cast("string")).alias("text")
    content = F.when(
        F.col("record_type").isin(*_AUXILIARY_TYPES),
        F.struct("record_id", "http_head", text),
    )
    return records.select(
        "record_id", "record_type", "concurrent_to", content.alias("content")
    )


def assemble_captures(records: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Return one row per response, revisit or resource, with its concurrent ``requests`` and ``metadata``.

    Either record may reference the other in WARC-Concurrent-To, and they may be in different files. The capture's
    own content is in ``response``. A capture without auxiliary records has empty arrays. Auxiliary records are
    deduplicated and orphaned ones are dropped, while duplicate captures are preserved. ``records`` is scanned once
    if ``links`` is its materialized ``record_links``. Otherwise it is scanned several times and should be materialized.
    """
    links = record_links(records) if links is None else links
    captures, capture_links = (
        df.where(F.col("record_type").isin(*_CAPTURE_TYPES)) for df in (records, links)
    )
    auxiliary_links = links.where(F.col("record_type").isin(*_AUXILIARY_TYPES))
    inbound_refs = auxiliary_links.select(
        F.explode("concurrent_to").alias("capture"), "record_type", "content"
    )
    outbound_refs = capture_links.select(
        F.col("record_id").alias("capture"),
        F.explode("concurrent_to").alias("record_id"),
    )
    outbound_refs = outbound_refs.join(auxiliary_links, "record_id").select(
        *inbound_refs.columns
    )

    def collect_content(record_type: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(F.col("record_type") == record_type, F.col("content")))
        )

    auxiliary_by_capture = inbound_refs.union(outbound_refs).groupBy(
        F.col("capture").alias("record_id")
    )
    auxiliary_by_capture = auxiliary_by_capture.agg(
        collect_content("request").alias("requests"),
        collect_content("metadata").alias("metadata"),
    )
    status = (
        F.regexp_extract("http_head", r"^\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("status")
    )
    content = F.struct(
        status,
        "http_head",
        "payload",
        "payload_bytes",
        "payload_digest",
        "stated_digest",
    )
    return (
        captures.drop("requests", "metadata")
        .join(auxiliary_by_capture, "record_id", "left")
        .select(
            *("record_id", "record_type", "date", "target_uri", "refers_to"),
            content.alias("response"),
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("requests", "metadata")
            ),
        )
    )


def resolve_revisits(captures: DataFrame, *columns: Column | str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the referenced capture, or null if there is none.

    The join is salted to spread the revisits of a single response across all tasks.
    """
    originals = captures.where(F.col("refers_to").isNull()).groupBy(
        F.col("record_id").alias("refers_to")
    )
    originals = originals.agg(F.min(F.struct(*columns)).alias("original"))
    return salted_join(
        captures.drop("original"),
        originals,
        "refers_to",
        spread_by="record_id",
        how="left",
    )


def metadata_field(metadata: Column | str, name: str) -> Column:
    """Extract the first value of a named field from a capture's metadata records, or null if missing or empty."""
    lines = F.array_join(F.transform(metadata, lambda record: record["text"]), "\n")
    return F.nullif(
        F.regexp_extract(lines, rf"(?im)^{re.escape(name)}:[ \t]*(.*)$", 1), F.lit("")
    )
