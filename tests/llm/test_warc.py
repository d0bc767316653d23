import base64
import gzip
import hashlib
import random
import zlib
from pathlib import Path

from roughselect.llm import jobs
from roughselect.llm.warc_format import decode_records, encode_record
from roughselect.llm.warc_reader import read_captures, read_records
from roughselect.llm.warc_writer import write_warc
from tests.llm.corpus import generate_text, table
from tests.support import to_multiset

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic test data, including the pages and URLs that mimic WARC syntax.
ROWS = [
    (1, "http://a.example/1", "<p>same é</p>"),
    (9, "http://a.example/9 ü?q#f", "<p>same é</p>"),
    (4, "http://a.example/4\r\nWARC-Type: request", "<p>same é</p>"),
    (None, "http://a.example/none", "<p>same é</p>"),
    (2, None, None),
    (3, "", ""),
    (5, "no url", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (6, "http://b.example/", generate_text("page", 300_000)),
    (7, "http://b.example/twice", "twice"),
    (7, "http://b.example/twice", "twice"),
]


def make_warc_record(record_type, record_id, block=b"", **link_headers):
    content_type = (
        "application/warc-fields" if record_type == "metadata" else "application/http"
    )
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "Content-Type": content_type,
    }
    headers |= {
        f"WARC-{name}".replace("_", "-"): target
        for name, target in link_headers.items()
    }
    return encode_record(headers, block)


def test_round_trip_preserves_all_payloads(spark, out):
    write_warc(
        table(spark, ROWS, PAGES_SCHEMA), out, min_revisit_bytes=1, captures_per_file=3
    )
    captures = read_captures(spark, out).collect()
    page_ids = [dict(row.metadata[0].fields).get("page-id") for row in captures]
    assert to_multiset(zip(page_ids, (row.payload for row in captures))) == to_multiset(
        (None if i is None else str(i), (html or "").encode()) for i, _, html in ROWS
    )
    assert all(
        row.request.head.startswith("GET ") and len(row.metadata) == 1
        for row in captures
    )
    assert all(
        r.response.declared_digest == f"sha1:{r.content.payload_digest}"
        for r in captures
    )
    revisit_ids = {
        i for i, r in zip(page_ids, captures) if r.response.type == "revisit"
    }
    assert revisit_ids == {"1", "4", "7", None}

    n_members = 0
    for file in Path(out).glob("*.warc.gz"):
        data = file.read_bytes()
        while data:
            decompressor = zlib.decompressobj(31)
            assert (
                len(list(decode_records(decompressor.decompress(data)))) == 1
                and decompressor.eof
            )
            data = decompressor.unused_data
            n_members = n_members + 1
    assert n_members == 3 * len(ROWS)


def test_linked_records_are_joined_across_files_in_either_direction(spark, tmp_path):
    response = make_warc_record(
        "response", "<r1>", b"HTTP/1.1 200 OK\r\n\r\nbody", Concurrent_To="<q1>"
    )
    (tmp_path / "a.warc.gz").write_bytes(
        make_warc_record("warcinfo", "<info>")
        + response
        + make_warc_record("request", "<q2>", b"GET /2\r\n\r\n", Concurrent_To="<r2>")
        + make_warc_record("request", "<orphan>", Concurrent_To="<nowhere>")
        + make_warc_record("revisit", "<r3>", Refers_To="<elsewhere>")
    )
    (tmp_path / "b.warc").write_bytes(
        gzip.decompress(
            make_warc_record(
                "metadata", "<m1>", b"link: x\r\nlink: y\r\n", Concurrent_To="<r1>"
            )
            + make_warc_record("metadata", "<m2>", b"via: z\r\n", Concurrent_To="<q1>")
            + make_warc_record("request", "<q1>", b"GET /1\r\n\r\n")
            + make_warc_record("revisit", "<r2>", Refers_To="<r1>")
            + response
        )
    )
    actual = [
        (
            r.record_id,
            r.request and r.request.head,
            [m.fields for m in r.metadata],
            r.payload,
        )
        for r in read_captures(spark, str(tmp_path)).collect()
    ]
    assert sorted(actual) == [
        ("<r1>", "GET /1", [[("link", "x"), ("link", "y")], [("via", "z")]], b"body"),
        ("<r2>", "GET /2", [], b"body"),
        ("<r3>", None, [], None),
    ]


def test_corrupt_records_are_reported_and_parsing_continues():
    # Deliberately corrupted for the test.
    member = make_warc_record("response", "<r>", b"0123456789")
    valid_record = gzip.decompress(member)
    missing_length = b"WARC/1.0\r\nA: b\r\n c\r\n\r\nlost\r\n"
    archive = (
        b"junk\nmore\n"
        + valid_record
        + missing_length
        + valid_record
        + valid_record[:-9]
    )
    records = list(decode_records(archive))
    expected_errors = [
        "bytes outside a record",
        None,
        "no valid Content-Length",
        None,
        "block cut short",
    ]
    assert [record.error for record in records] == expected_errors
    assert records[2].headers == {"a": ["b c"]}
    truncated_records = decode_records(member + member[:30])
    assert [record.error for record in truncated_records] == [
        None,
        "broken compression",
    ]


def test_streaming_large_files_matches_whole_file_reads(spark, tmp_path):
    # Synthetic binary blocks, some of which mimic the start of a record.
    blocks = [
        random.Random(1).randbytes(50_000),
        b"\r\n\r\nWARC/1.1\r\n",
        b"WWARC/1.WARC/1.",
    ]
    members = [
        make_warc_record("resource", f"<{n}>", b"\n\n" + block)
        for n, block in enumerate(blocks)
    ]
    for name in ("a [1].warc.gz", "b%20.warc.gz"):
        (tmp_path / name).write_bytes(gzip.compress(b"junk\n") + b"".join(members))
    (tmp_path / "small.warc.gz").write_bytes(members[1])
    (tmp_path / "plain.warc").write_bytes(gzip.decompress(members[2]) * 20)
    expected = read_records(spark, str(tmp_path)).collect()

    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "10000")
    try:
        streamed = read_records(spark, str(tmp_path), whole_file_bytes=1000).collect()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert (
        sorted(streamed, key=repr) == sorted(expected, key=repr) and len(expected) == 29
    )
    assert {row.payload for row in streamed if not row.error} == set(blocks)


def test_empty_table(spark, out):
    write_warc(table(spark, [], PAGES_SCHEMA), out)
    assert (
        read_records(spark, out).collect() == read_captures(spark, out).collect() == []
    )


def test_job_lists_responses_and_revisits(spark, tmp_path):
    table(spark, ROWS, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    original_ids = [9, None, 9, 9, 3, None, None, None, None, 7]
    expected = []
    for (page_id, _, html), original_id in zip(ROWS, original_ids):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if original_id else "response"
        expected.append((page_id, len(payload), digest, record_type, original_id))
    assert to_multiset(
        jobs.warc_round_trip(spark, str(tmp_path)).collect()
    ) == to_multiset(expected)
