"""Write web pages as WARC 1.1 archives with deduplicated payloads.

Records are built with SQL functions, and each is compressed as a separate gzip member, as the standard
recommends, so that archive tools can read a record by offset. Output goes through Spark's text writer, so
archives can be written to any file system Spark supports, and task retries do not create duplicates.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.llm.batches import each_as_bytes
from chicane.llm.workspace import (
    LOW_FOOTPRINT_SETTINGS,
    materialize_output,
    session_settings,
)
from chicane.operators.keyed import Lookup
from chicane.sources.folders import Folder

PAGE_ID_FIELD = "page-id"
UNKNOWN_URI = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
# A gzip member ends with its little-endian uncompressed size, so the last byte is zero for sizes under 16 MB.
_MEMBER_END = b"\0"
# The base32 alphabets used by Spark and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to base32, ten digits at a time."""
    parts = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(F.concat(*parts), _SPARK_DIGITS, _RFC_DIGITS)


def _record_id(capture_id: Column, record_type: str) -> Column:
    """Build a name-based UUID, so that a revisit can reference its response before that is written."""
    digest = F.md5(F.concat(capture_id, F.lit(record_type)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _fields(fields: Mapping[str, Column | str]) -> Column:
    """Format fields as header lines, omitting those with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value), F.lit(_LINE_END))
        for name, value in fields.items()
    )
    return F.concat_ws("", *lines)


def _format_message(
    start_line: Column | str,
    fields: Mapping[str, Column | str],
    body: Column | str = "",
) -> Column:
    return F.concat(
        F.lit(start_line),
        F.lit(_LINE_END),
        _fields(fields),
        F.lit(_LINE_END),
        F.lit(body),
    )


def _build_captures(pages: DataFrame, date: str, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a ``capture`` id and, for revisits, the id of the ``original`` capture."""
    uri = F.coalesce(F.nullif(F.col("url"), F.lit("")), F.lit(UNKNOWN_URI))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    pages = (
        pages.select(
            "page_id", uri.alias("uri"), F.coalesce("html", F.lit("")).alias("payload")
        )
        .withColumn("sha1", F.sha1("payload"))
        .withColumn(
            "capture", F.md5(F.concat_ws(" ", F.lit(date), "sha1", "uri", "page_id"))
        )
    )
    payload_groups = (
        pages.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.count("*").alias("pages"),
            F.max(F.struct("page_id", "capture"))["capture"].alias("original"),
        )
    )
    originals = Lookup.counted(
        materialize_output(
            payload_groups.filter("pages > 1").drop("pages"), "originals"
        ),
        ["sha1"],
    )
    return originals.join_to(pages, "left", ["capture"]).withColumn(
        "original", F.nullif("original", "capture")
    )


def _build_records(captures: DataFrame, date: str) -> DataFrame:
    capture_id = F.col("capture")
    uri = F.col("uri")
    is_revisit = F.col("original").isNotNull()
    uri_pattern = r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*)/?([^#]*)"
    request = _format_message(
        F.concat(
            F.lit("GET /"), F.regexp_extract(uri, uri_pattern, 2), F.lit(" HTTP/1.1")
        ),
        {"Host": F.regexp_extract(uri, uri_pattern, 1)},
    )
    response = _format_message(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length("payload"),
        },
        F.when(is_revisit, "").otherwise(F.col("payload")),
    )
    blocks = {
        "request": request,
        "response": response,
        "metadata": _fields({PAGE_ID_FIELD: F.col("page_id")}),
    }
    concurrent_header = {"WARC-Concurrent-To": _record_id(capture_id, "response")}
    headers = {
        "request": concurrent_header
        | {"Content-Type": "application/http; msgtype=request"},
        "response": {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32(F.col("sha1"))),
            "WARC-Refers-To": _record_id(F.col("original"), "response"),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "Content-Type": "application/http; msgtype=response",
        },
        "metadata": concurrent_header | {"Content-Type": "application/warc-fields"},
    }

    def format_record(record_type: str) -> Column:
        type_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(capture_id, record_type),
        } | headers[record_type]
        common_headers = {
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Length": F.octet_length(record_type),
        }
        return F.concat(
            _format_message(
                "WARC/1.1", type_headers | common_headers, F.col(record_type)
            ),
            F.lit(2 * _LINE_END),
        ).alias(record_type)

    return captures.withColumns(blocks).select(*map(format_record, blocks))


def _gzip_members(records: DataFrame, level: int) -> DataFrame:
    """Compress each record as a gzip member, stripping each row's trailing ``_MEMBER_END``, which the writer re-adds."""

    def compress_row(*row: bytes) -> bytes:
        compressed = b"".join(
            zlib.compress(record, level, _GZIP_FORMAT) for record in row
        )
        if not compressed.endswith(_MEMBER_END):
            compressed += zlib.compress(b"", level, _GZIP_FORMAT)
        return compressed.removesuffix(_MEMBER_END)

    @F.arrow_udf("binary")
    def compress(request: pa.Array, response: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(
            map(compress_row, *map(each_as_bytes, (request, response, metadata))),
            pa.binary(),
        )

    return records.select(
        compress(
            *(F.col(record_type).cast("binary") for record_type in records.columns)
        ).cast("string")
    )


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    pages_per_file: int = 50_000,
    level: int = zlib.Z_BEST_SPEED,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to a new directory of ``.warc.gz`` files, compressed at zlib's ``level``.

    Each page produces a request, a response, and a metadata record with its id. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is the response, and the rest are revisits.

    Null html is treated as empty, a null or empty url becomes ``UNKNOWN_URI``, and url whitespace is percent-encoded.
    A null id sorts lowest and is omitted from the metadata. Duplicate rows produce duplicate records.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = _build_records(_build_captures(pages, date, min_revisit_bytes), date)
    writer = _gzip_members(records, level).write.option(
        "maxRecordsPerFile", pages_per_file
    )
    with session_settings(pages.sparkSession, LOW_FOOTPRINT_SETTINGS):
        writer.text(path, compression="none", lineSep=_MEMBER_END.decode())
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        folder.move(name, name.removesuffix(".txt") + ".warc.gz")
