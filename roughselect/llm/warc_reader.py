"""Read WARC files and assemble their records into one nested row per capture."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roughselect.llm.batches import batch_by_size, iter_rows
from roughselect.llm.columns import shuffle_join
from roughselect.llm.warc_format import (
    Record,
    decode_chunks,
    decode_records,
    split_http,
)
from roughselect.llm.warc_writer import payload_digest
from roughselect.plans.reuse import checkpoint
from roughselect.sources.filesystem import to_literal_path

_RECORDS_SCHEMA = (
    "file string, record_id string, type string, uri string, date string, "
    "concurrent_to array<string>, refers_to string, declared_digest string, head string, "
    "payload_bytes long, payload_digest string, error string, payload binary"
)
_CAPTURE_TYPES = ("response", "revisit", "resource")
_COMPANION_TYPES = ("request", "metadata")
_RECORD_START = b"WARC/1."
_BATCH_BYTES = 1 << 22
_ROW_OVERHEAD_BYTES = 512


def read_records(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    whole_file_bytes: int = 256 << 20,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` into one row per record.

    ``head`` holds the HTTP message head or the text of a warc-fields block. ``payload`` is the
    rest of the block, or null if ``payloads`` is false; either way, its size and SHA-1 are computed
    from the bytes read. Corrupt records are returned as rows with ``error`` set.

    Compressed files larger than ``whole_file_bytes`` are decompressed by Spark and streamed, so
    they have no size limit, but a corrupt gzip stream raises in Spark's reader and fails the job.
    All other files are loaded whole into task memory, which Spark limits to 2 GB per file.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    parser_args = to_arrow_schema(schema), payloads
    # Filters on ``_metadata`` prune files before any content is read.
    uri = F.col("_metadata.file_path")
    size = F.col("_metadata.file_size")
    is_streamed = (size > whole_file_bytes) & uri.endswith(".gz")
    whole_files_df = files_df.where(~is_streamed).select(uri, "content")
    records_df = whole_files_df.mapInArrow(partial(_parse_files, *parser_args), schema)
    if streamed_paths := [
        to_literal_path(row[0])
        for row in files_df.where(is_streamed).select(uri).collect()
    ]:
        lines_df = spark.read.text(streamed_paths, lineSep=_RECORD_START.decode())
        chunks_df = lines_df.select(uri, F.col("value").cast("binary"))
        records_df = records_df.union(
            chunks_df.mapInArrow(partial(_parse_chunks, *parser_args), schema)
        )
    return records_df


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response, revisit or resource from ``read_records``, without payloads.

    ``response`` describes that record. ``request`` and the ``metadata`` array hold the records
    linked to it by ``WARC-Concurrent-To``, in either direction and across files; a metadata record
    may also be linked through the request. ``content`` holds the ``record_id``, size and digest of
    the full payload, which for a revisit come from the referenced record.

    Missing parts are null or an empty array. If several requests match, the one with the smallest
    id is used. Duplicate records count once. Corrupt records and records without an id are dropped.
    """
    valid_df = checkpoint(
        records.where("error IS NULL AND record_id IS NOT NULL").drop("payload")
    )
    captures_df = valid_df.where(F.col("type").isin(*_CAPTURE_TYPES))
    companions_df = valid_df.where(F.col("type").isin(*_COMPANION_TYPES))

    linked_id = F.explode("concurrent_to")
    direct_links_df = captures_df.select("record_id", linked_id.alias("part_id")).union(
        companions_df.select(linked_id, "record_id")
    )
    metadata_links_df = companions_df.where("type = 'metadata'").select(
        linked_id.alias("part_id"), F.col("record_id").alias("note_id")
    )
    indirect_links_df = shuffle_join(
        direct_links_df, metadata_links_df, "part_id"
    ).select("record_id", "note_id")
    parts_df = companions_df.select(
        F.col("record_id").alias("part_id"),
        "type",
        F.struct("record_id", "head").alias("part"),
    )
    transactions_df = (
        shuffle_join(direct_links_df.union(indirect_links_df), parts_df, "part_id")
        .groupBy("record_id")
        .agg(
            F.min(F.when(F.col("type") == "request", F.col("part"))).alias("request"),
            F.collect_set(F.when(F.col("type") == "metadata", F.col("part"))).alias(
                "notes"
            ),
        )
    )

    has_payload = F.col("type") != "revisit"
    responses_df = captures_df.select(
        "record_id",
        "uri",
        "date",
        F.struct("type", "head", "declared_digest", "refers_to").alias("response"),
        # A revisit without a reference joins on its own id to avoid skew on null join keys.
        F.coalesce(F.when(~has_payload, F.col("refers_to")), "record_id").alias(
            "content_id"
        ),
    ).distinct()
    contents_df = captures_df.where(has_payload).select(
        F.col("record_id").alias("content_id"),
        F.struct("record_id", "payload_bytes", "payload_digest").alias("content"),
    )
    resolved_df = shuffle_join(
        responses_df, contents_df.distinct(), "content_id", "left"
    )
    metadata = F.transform(
        F.sort_array(F.coalesce("notes", F.array())), _with_metadata_fields
    )
    return shuffle_join(resolved_df, transactions_df, "record_id", "left").select(
        "record_id",
        "uri",
        "date",
        "request",
        "response",
        metadata.alias("metadata"),
        "content",
    )


def read_captures(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read and assemble the captures under ``path``, optionally with each full ``payload``.

    Payloads bypass ``assemble_captures``. They are read in a second scan and joined at the end, so
    they are shuffled only once.
    """
    captures_df = assemble_captures(read_records(spark, path, payloads=False))
    if not payloads:
        return captures_df
    payload_records_df = read_records(spark, path).where(
        "type IN ('response', 'resource') AND error IS NULL"
    )
    payloads_df = payload_records_df.select(
        F.col("record_id").alias("content_id"), "payload"
    ).distinct()
    keyed_df = captures_df.withColumn(
        "content_id", F.coalesce("content.record_id", "record_id")
    )
    return shuffle_join(keyed_df, payloads_df, "content_id", "left").drop("content_id")


def _with_metadata_fields(part: Column) -> Column:
    """Parse a metadata record's lines into ``fields``, an array because names may repeat."""
    field_names, field_values = (
        F.regexp_extract_all(part["head"], F.lit(r"(?m)^([^:\s]+):[ \t]*(.*)$"), group)
        for group in (1, 2)
    )
    fields = F.zip_with(
        field_names,
        field_values,
        lambda name, value: F.struct(name.alias("name"), value.alias("value")),
    )
    return F.struct(part["record_id"].alias("record_id"), fields.alias("fields"))


def _parse_files(
    schema: pa.Schema, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        _record_to_row(path.as_py(), record, payloads)
        for batch in batches
        for path, content in zip(*batch.columns)
        for record in decode_records(content.as_py())
    )
    return _to_record_batches(rows, schema)


def _parse_chunks(
    schema: pa.Schema, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reassemble and parse file chunks, which arrive in order as Spark never splits gzip files."""
    rows = (
        _record_to_row(path, record, payloads)
        for path, chunks in groupby(iter_rows(batches), itemgetter(0))
        for record in decode_chunks(
            _RECORD_START + chunk if index else chunk
            for index, (_, chunk) in enumerate(chunks)
        )
    )
    return _to_record_batches(rows, schema)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for row_batch in batch_by_size(
        rows, lambda row: _ROW_OVERHEAD_BYTES + len(row[-1] or b""), _BATCH_BYTES
    ):
        yield pa.record_batch(list(zip(*row_batch)), schema=schema)


def _record_to_row(file_path: str, record: Record, payloads: bool) -> tuple:
    get_header = {name: values[0] for name, values in record.headers.items()}.get
    content_type = get_header("content-type", "").lower()
    head, payload = None, record.block
    if content_type.startswith("application/http"):
        head, payload = split_http(record.block)
    elif content_type.startswith("application/warc-fields"):
        head = record.block.decode(errors="replace")
        payload = b""
    return (
        file_path,
        get_header("warc-record-id"),
        get_header("warc-type"),
        get_header("warc-target-uri"),
        get_header("warc-date"),
        record.headers.get("warc-concurrent-to", []),
        get_header("warc-refers-to"),
        get_header("warc-payload-digest"),
        head,
        len(payload),
        payload_digest(payload) if get_header("warc-type") in _CAPTURE_TYPES else None,
        record.error,
        payload if payloads else None,
    )
