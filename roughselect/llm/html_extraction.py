"""Extract the main text of web pages by diffing each page against the one at the nearest URL.

Pages on the same host with similar paths share a template, so the lines they have in common, in the
same order, are boilerplate. Diffing alone makes two kinds of error, which markup helps to prevent.
Adverts, menus and comments that vary between pages are removed based on their markup. A paragraph
inside ``<article>`` is kept even if the neighbouring page also contains it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughselect.llm.alignment import common_subsequence
from roughselect.llm.batches import values
from roughselect.llm.columns import (
    ROW_KEY,
    utf8_bytes,
    row_key,
    shuffle_join,
    text_or_empty,
)
from roughselect.llm.html_lines import PROSE, UNMARKED, extract_text_lines
from roughselect.plans.numbering import number_rows
from roughselect.plans.parallelism import spread
from roughselect.plans.reuse import checkpoint

_URL_PATTERN = r"^(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^?#]*)"
# Offsets of a page's neighbours among the sorted paths, in order of preference.
_NEIGHBOUR_OFFSETS = (-1, 1, -2, 2)


def extract_main_text(pages: DataFrame, copy_share: float = 0.98) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_shared_lines`` for every row of ``pages``.

    A page's neighbours are the two paths before and after its own on the same host. It is aligned
    with the one that has the longest common path prefix, with ties going to the closest and then
    the earlier, and ``n_shared_lines`` lines are removed. A neighbour containing at least
    ``copy_share`` of the page's text is skipped as a duplicate. If the markup identifies a main
    region or an article, only the lines inside it are kept.

    Pages with the same host and path are deduplicated, so a hot URL counts as one neighbour.
    A page with no neighbour, such as one with a null url, is filtered by markup alone. A null html
    yields empty text. Duplicate rows and null ids each get a result, other columns are ignored, and
    empty input returns no rows.
    """
    pages = spread(pages.select("page_id", "url", "html"))
    key_cols = row_key("page_id", "url", "html")
    host = F.lower(F.regexp_extract(text_or_empty("url"), _URL_PATTERN, 1)).alias(
        "host"
    )
    path = F.rtrim(
        F.regexp_extract(text_or_empty("url"), _URL_PATTERN, 2), F.lit("/")
    ).alias("path")
    line_hashes = F.arrow_udf(_hash_lines, "array<long>")(utf8_bytes("html")).alias(
        "lines"
    )
    # Rank the URLs with a range-partitioned sort, so a large host is spread over many tasks.
    distinct_urls = pages.select(host, path).where("host != ''").distinct()
    url_ranks = number_rows(distinct_urls, ["host", "path"], "rank")
    hashed_pages = shuffle_join(
        pages.select(*key_cols, host, path, line_hashes), url_ranks, ["host", "path"]
    )
    aligned = _align_with_neighbours(checkpoint(hashed_pages))

    def remove_boilerplate(
        compressed_pages: pa.Array, page_alignments: pa.Array
    ) -> pa.Array:
        result_type = pa.struct([("text", pa.string()), ("n_shared_lines", pa.int32())])
        return pa.array(
            _remove_shared_lines(compressed_pages, page_alignments, copy_share),
            result_type,
        )

    compressed = F.arrow_udf(_compress_lines, "binary")(utf8_bytes("html")).alias(
        "packed"
    )
    result = F.arrow_udf(remove_boilerplate, "text string, n_shared_lines int")(
        "packed", "alignments"
    )
    joined = shuffle_join(
        pages.select(*key_cols, "page_id", "url", compressed), aligned, ROW_KEY, "left"
    )
    return joined.select("page_id", "url", result.alias("main")).select(
        "page_id", "url", "main.*"
    )


def _align_with_neighbours(hashed_pages: DataFrame) -> DataFrame:
    """Return the indices of the lines each page shares with each neighbour, nearest first."""
    lines_by_url = hashed_pages.groupBy("host", "rank", "path").agg(
        F.max("lines").alias("other_lines")
    )
    rank_offsets = F.posexplode(F.lit(list(_NEIGHBOUR_OFFSETS))).alias(
        "preference", "step"
    )
    neighbours = (
        lines_by_url.where(F.size("other_lines") > 0)
        .select("*", rank_offsets)
        .withColumn("rank", F.col("rank") - F.col("step"))
        .withColumnRenamed("path", "other_path")
    )
    prefix_length = F.arrow_udf(_common_prefix_lengths, "int")("path", "other_path")
    shared_lines = F.arrow_udf(_find_shared_lines, "array<int>")("lines", "other_lines")
    candidate = F.struct(
        (-prefix_length).alias("distance"), "preference", shared_lines.alias("shared")
    )
    pairs = shuffle_join(hashed_pages, neighbours, ["host", "rank"]).select(
        *ROW_KEY, candidate.alias("pair")
    )
    alignments = F.sort_array(F.collect_set("pair"))["shared"].alias("alignments")
    return pairs.groupBy(*ROW_KEY).agg(alignments)


def _parse_pages(pages: pa.Array) -> Iterator[list[tuple[int, str]]]:
    return (extract_text_lines(html.decode(errors="replace")) for html in values(pages))


def _hash_lines(pages: pa.Array) -> pa.Array:
    digest = xxhash.xxh3_64_intdigest
    hashes = (
        [digest(text.encode()) >> 1 for _, text in page] for page in _parse_pages(pages)
    )
    return pa.array(hashes, pa.list_(pa.int64()))


def _compress_lines(pages: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(1).compress
    texts = (
        "".join(f"{zone}{text}\n" for zone, text in page)
        for page in _parse_pages(pages)
    )
    return pa.array((compress(text.encode()) for text in texts), pa.binary())


def _common_prefix_lengths(paths: pa.Array, others: pa.Array) -> pa.Array:
    prefixes = map(os.path.commonprefix, zip(values(paths), values(others)))
    return pa.array(map(len, prefixes), pa.int32())


def _find_shared_lines(lines: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array(
        map(common_subsequence, values(lines), values(others)), pa.list_(pa.int32())
    )


def _remove_shared_lines(
    compressed_pages: pa.Array, page_alignments: pa.Array, copy_share: float
) -> Iterator[tuple]:
    decompress = zstandard.ZstdDecompressor().decompress
    for data, alignments in zip(
        map(decompress, values(compressed_pages)), values(page_alignments)
    ):
        lines = [(int(line[0]), line[1:]) for line in data.decode().split("\n")[:-1]]
        line_lengths = [len(text) for _, text in lines]
        valid_alignments = (
            indices
            for indices in alignments or []
            if sum(line_lengths[idx] for idx in indices)
            < copy_share * sum(line_lengths)
        )
        removed_indices = {
            idx for idx in next(valid_alignments, []) if lines[idx][0] != PROSE
        }
        has_main_region = any(zone != UNMARKED for zone, _ in lines)
        content_lines = (
            text
            for idx, (zone, text) in enumerate(lines)
            if idx not in removed_indices and (zone != UNMARKED or not has_main_region)
        )
        yield "\n".join(content_lines), len(removed_indices)
