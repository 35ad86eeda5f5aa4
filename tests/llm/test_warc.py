"""Tests for WARC reading and writing. All pages and archives here, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import random
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from chicane.llm import queries, warc_reading
from chicane.llm.warc_reading import assemble_captures, read_records, split_records
from chicane.llm.warc_writing import write_archives
from tests.llm.corpora import (
    collect_dicts,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import get_data_folder, create_df, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def size_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_type, record_id, block, *extra_headers):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n <{record_id}>",
        *extra_headers,
    ]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_sample_pages_round_trip(spark):
    expected = [
        (row["page_id"], *size_and_digest(row["html"]), "response", None)
        for row in read_sample_table("pages")
    ]
    assert collect_sorted_rows(
        queries.archived_pages(spark, get_data_folder("sf0.01"))
    ) == sorted(expected)


def test_duplicate_payloads_revisit_max_page_id_and_edge_cases_round_trip(
    spark, tmp_path
):
    warc_like_payload = (
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n日本\x00\r\n\r"
    )
    pages = [
        (None, "https://a.example/", "same", 9),
        (1, None, None, 2),
        (2, "", "", None),
        (3, "https://a.example/x y\r\nWARC-Type: forged", warc_like_payload, None),
        (4, "not a url", generate_text(1, 300_000), None),
        *[(5, "https://a.example/", "same", 9)] * 2,
        *[(9, "https://b.example/?q#f", "same", None)] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [page[:3] for page in pages])
    )
    pages_df.repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_sorted_rows(queries.archived_pages(spark, str(tmp_path))) == [
        (
            page_id,
            *size_and_digest(html),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, _, html, original_id in pages
    ]


def test_report_computes_size_and_digest_from_assembled_captures(
    spark, tmp_path, monkeypatch
):
    def assemble_with_payload_marker(*dfs):
        marked_response = F.col("response").withField(
            "payload", F.concat("response.payload", F.lit(b"!"))
        )
        return assemble_captures(*dfs).withColumn("response", marked_response)

    monkeypatch.setattr(warc_reading, "assemble_captures", assemble_with_payload_marker)
    pages = [
        (1, "https://a.example/", "<p>日本</p>"),
        (2, "https://b.example/", "same"),
        (3, None, "same"),
    ]
    create_df(spark, PAGES_SCHEMA, pages).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_sorted_rows(
        queries.archived_pages(spark, str(tmp_path)),
        "page_id",
        "payload_bytes",
        "payload_digest",
    ) == [(page_id, *size_and_digest(f"{html}!")) for page_id, _, html in pages]


def test_empty_table_has_no_captures(spark, tmp_path):
    create_df(spark, PAGES_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_sorted_rows(queries.archived_pages(spark, str(tmp_path))) == []


def test_archives_are_standard_gzip_files_and_small_payloads_are_not_revisited(
    spark, tmp_path
):
    pages = [
        (page_id, "https://u@h.example/p?q#f", html)
        for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    capture_time = datetime(2024, 5, 1, tzinfo=UTC)
    write_archives(
        create_df(spark, PAGES_SCHEMA, pages),
        str(tmp_path / "out"),
        capture_time,
        min_revisit_bytes=3,
        pages_per_file=2,
    )
    text = "".join(
        gzip.decompress(file.read_bytes()).decode()
        for file in sorted(tmp_path.glob("out/*.warc.gz"))
    )
    assert sorted(re.findall(r"WARC-Type: (res\w+|rev\w+)", text)) == [
        "response"
    ] * 3 + ["revisit"]
    assert len(set(re.findall(r"WARC-Record-ID: <urn:uuid:[0-9a-f-]{36}>", text))) == 12
    assert (
        text.startswith("WARC/1.1\r\n")
        and text.count("WARC-Date: 2024-05-01T00:00:00Z\r\n") == 12
    )
    assert (
        text.count(
            "Content-Length: 38\r\n\r\nGET /p?q HTTP/1.1\r\nHost: h.example\r\n\r\n\r\n\r\n"
        )
        == 4
    )


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


@pytest.mark.parametrize(
    "url_bytes", [1, 1 << 24], ids=["short records", "records of over 16 MB"]
)
def test_each_record_is_a_separate_gzip_member(spark, tmp_path, url_bytes):
    pages = [
        (1, "u" * url_bytes, "日本\x00"),
        (2, "https://a.example/", generate_text(2, 9000)),
        (3, None, None),
    ]
    write_archives(
        create_df(spark, PAGES_SCHEMA, pages).coalesce(1),
        str(tmp_path / "out"),
        datetime(2024, 5, 1, tzinfo=UTC),
    )
    (archive,) = tmp_path.glob("out/*.warc.gz")
    records_by_member = [
        list(split_records([member]))
        for member in iter_gzip_members(archive.read_bytes())
        if member
    ]
    record_types = [
        re.search(rb"WARC-Type: (\w+)", header)[1]
        for ((header, _),) in records_by_member
    ]
    assert record_types == [b"request", b"response", b"metadata"] * 3
    records_df = read_records(spark, str(tmp_path / "out")).filter(
        "record_type IN ('response', 'damaged')"
    )
    assert collect_sorted_rows(records_df, "payload_bytes", "payload_digest") == sorted(
        size_and_digest(html) for *_, html in pages
    )


def test_third_party_records_are_joined_in_both_directions_and_across_files(
    spark, tmp_path
):
    content_type = "Content-Type: application/http"
    payload = bytes(random.Random(1).choices(b"\r\n\r\n\xff\x00", k=300_000))
    gzip_records = [
        record("warcinfo", "info", b"software: none"),
        record("request", "q1", b"GET / HTTP/1.1\r\n\r\n", content_type),
        record(
            "response",
            "r1",
            b"HTTP/1.1 404 Gone\r\n\r\n" + payload,
            content_type,
            "WARC-Concurrent-To: <q1>",
        ),
        record("resource", "r2", b"alone"),
    ]
    plain_records = [
        record("metadata", record_id, b"a: b", "WARC-Concurrent-To: <r1>")
        for record_id in ("m1", "m2", "m2")
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    (tmp_path / "b.warc").write_bytes(
        b"".join(plain_records)
        + record("request", "orphan", b"")
        + b"WARC/1.0\r\ncut short"
    )

    records_df = read_records(spark, str(tmp_path))
    corrupt_df = records_df.filter("record_type = 'damaged'")
    assert collect_sorted_rows(corrupt_df, "file", "payload") == [
        ("b.warc", b"WARC/1.0\r\ncut short")
    ]
    joined, standalone = sorted(
        collect_dicts(assemble_captures(records_df)),
        key=lambda capture: capture["record_id"],
    )
    assert (joined["response"]["status"], joined["response"]["payload"]) == (
        404,
        payload,
    )
    assert joined["requests"] == [
        {"record_id": "<q1>", "http_head": "GET / HTTP/1.1", "text": ""}
    ]
    assert [entry["record_id"] for entry in joined["metadata"]] == ["<m1>", "<m2>"]
    assert (
        standalone["response"]["payload"],
        standalone["requests"],
        standalone["metadata"],
    ) == (b"alone", [], [])


@pytest.mark.parametrize("chunk", [1, 7, 10_000])
def test_parsing_resumes_after_corrupt_records(chunk):
    valid_records = [
        record("resource", record_id, record_id.encode())
        for record_id in ("one", "two", "three")
    ]
    bad_length_record = record("resource", "x", b"x").replace(
        b"Length: 1", b"Length: 9999"
    )
    stream = (
        valid_records[0]
        + b"noise"
        + valid_records[1]
        + bad_length_record
        + valid_records[2][:-5]
        + valid_records[2]
    )
    actual = split_records(
        stream[offset : offset + chunk] for offset in range(0, len(stream), chunk)
    )
    assert [block if header else None for header, block in actual] == [
        b"one",
        None,
        b"two",
        None,
        b"three",
    ]
