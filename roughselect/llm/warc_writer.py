"""Write pages as WARC transactions with deduplicated payloads."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roughselect.llm.batches import batch_by_size, iter_rows
from roughselect.llm.columns import (
    ROW_KEY,
    utf8_bytes,
    zstd_compress,
    row_key,
    shuffle_join,
)
from roughselect.llm.warc_format import encode_record
from roughselect.plans.reuse import checkpoint
from roughselect.sources import filesystem

# Standard WARC profile for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://([^/?#]*))?([^#]*)")
_BATCH_BYTES = 1 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    captures_per_file: int = 10_000,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as ``.warc.gz`` files in a new ``folder``.

    Each page produces a response, followed by a request and a metadata record linked to it by
    ``WARC-Concurrent-To``; the metadata record holds the ``page-id``. Each record is a gzip member.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is written as the response and the others as revisits. Output uses Spark's commit
    protocol, so task retries do not create duplicates.

    Null html is written as an empty payload, a null url as ``about:blank``, and a null id ranks
    lowest. A duplicate row is a separate capture, written as a revisit of the first. Other columns
    are ignored, and empty input produces an archive with no records.
    """
    key_cols = row_key("page_id", "url", "html")
    payload = utf8_bytes("html")
    uri = F.coalesce("url", F.lit("about:blank")).alias("uri")
    digests_df = checkpoint(
        pages.where(F.length(payload) >= min_revisit_bytes).select(
            *key_cols, "page_id", uri, F.unhex(F.sha2(payload, 256)).alias("digest")
        )
    )
    original = F.max(F.struct("page_id", *ROW_KEY, "uri")).alias("original")
    duplicate_groups_df = (
        digests_df.groupBy("digest")
        .agg(original, F.count("*").alias("n"))
        .where("n > 1")
    )
    originals_df = shuffle_join(
        digests_df.select(*ROW_KEY, "digest"), checkpoint(duplicate_groups_df), "digest"
    )
    originals_df = originals_df.select(*ROW_KEY, "original").distinct()

    rows_df = pages.select(
        *key_cols, "page_id", uri, zstd_compress(payload).alias("packed")
    )
    copy_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("id"))
    captures_df = shuffle_join(rows_df, originals_df, ROW_KEY, "left").withColumn(
        "copy", copy_number
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    encoded_df = captures_df.mapInArrow(partial(_encode_captures, date), "value binary")
    writer = encoded_df.select(F.col("value").cast("string")).write
    writer.option("maxRecordsPerFile", captures_per_file).text(
        folder, "none", lineSep="\0"
    )
    filesystem.replace_suffix(pages.sparkSession, folder, ".txt", ".warc.gz")


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 in uppercase base32, as used after ``sha1:`` in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_captures(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each capture's records, omitting the final byte.

    The text writer restores that byte as its NUL line separator. A gzip member ends with the high
    byte of its uncompressed size, which is 0 for the trailing metadata record.
    """
    decompress = zstandard.ZstdDecompressor().decompress

    def iter_transactions() -> Iterator[bytes]:
        for row_id, tag, page_id, uri, compressed, original, copy_number in iter_rows(
            batches
        ):
            capture_key = (date, row_id, tag, copy_number)
            yield _encode_transaction(
                capture_key, page_id, uri, date, decompress(compressed), original
            )[:-1]

    for transaction_batch in batch_by_size(iter_transactions(), len, _BATCH_BYTES):
        yield pa.record_batch({"value": pa.array(transaction_batch, pa.binary())})


def _encode_transaction(
    capture_key: tuple,
    page_id: int | None,
    uri: str,
    date: str,
    payload: bytes,
    original: dict | None,
) -> bytes:
    response_id = _make_record_id(*capture_key, "response")
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": response_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if (
        original
        and (original_key := (date, original["id"], original["tag"], 1)) != capture_key
    ):
        payload = b""
        response_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(*original_key, "response"),
            "WARC-Refers-To-Target-URI": original["uri"],
            "WARC-Refers-To-Date": date,
        }

    def encode_companion(record_type: str, content_type: str, block: str) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _make_record_id(*capture_key, record_type),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Concurrent-To": response_id,
            "Content-Type": content_type,
        }
        return encode_record(headers, block.encode())

    host, path = _HOST_AND_PATH.match(quote(uri, safe="%/:?#[]@!$&'()*+,;=")).groups("")
    request = f"GET {path or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    fields = "" if page_id is None else f"page-id: {page_id}\r\n"
    return (
        encode_record(response_headers, http_head.encode() + payload)
        + encode_companion("request", "application/http; msgtype=request", request)
        + encode_companion("metadata", "application/warc-fields", fields)
    )


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ':'.join(map(str, parts))).urn}>"
