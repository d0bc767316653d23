"""Exact substring deduplication using a distributed suffix sort with hash-based comparisons.

Two suffixes that share ``min_length`` bytes are neighbours in the suffix array (Lee et al., 2022).
The full array is never materialized:

1. Suffixes are bucketed by anchor (see ``anchors``). Anchors are counted over the corpus, and
   buckets with a single suffix are skipped because they need no sorting.
2. The remaining suffixes are shuffled as passages to their anchor's task. Anchors from the same
   region of text map to the same task, so a duplicated passage is shuffled once and unsplit.
3. Each task sorts its buckets (see ``suffix_sort``) and emits adjacent suffixes whose common
   prefix is long enough.
4. A skewed anchor is salted across many tasks. Each task forwards one suffix per distinct window
   to the next pass, which uses the whole window as the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughselect.errors import SettingsError
from roughselect.llm.anchors import TILE_BYTES, AnchorFinder
from roughselect.llm.batches import (
    batch_by_size,
    offsets,
    iter_rows,
    run_start_mask,
    find_true_ranges,
    explode_indices,
    values,
)
from roughselect.llm.columns import (
    ROW_KEY,
    utf8_bytes,
    zstd_compress,
    row_key,
    shuffle_join,
    get_shuffle_partitions,
)
from roughselect.llm.suffix_sort import sort_suffixes
from roughselect.plans.parallelism import spread
from roughselect.plans.reuse import checkpoint

# A text is a whole document or, in later passes, a substring starting at byte offset ``origin``.
_TEXT_KEY = (*ROW_KEY, "origin")
_RUNS_SCHEMA = (
    "id long, tag int, origin int, start int, end int, key long, occurrences int"
)
_PASSAGES_SCHEMA = (
    "task long, crowded boolean, id long, tag int, origin int, data binary"
)
_SORT_RESULT_SCHEMA = "id long, tag int, origin int, end int, data binary"
_REMOVAL_RESULT_SCHEMA = "spans array<struct<start: int, end: int>>, kept binary"

_BATCH_BYTES = 1 << 21
_SUFFIX_BATCH_SIZE = 1 << 16
_MIN_SLICE = 32
# Each pass leaves one suffix per slice. The final pass disables salting; real corpora finish sooner.
_MAX_PASSES = 8


def remove_repeats(
    docs: DataFrame, min_length: int = 200, max_bucket: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges, end-exclusive) and
    ``kept`` (the remaining bytes) for each row. All occurrences are removed, including overlapping
    ones in the same document; matches never cross document boundaries. ``max_bucket`` is the
    occurrence count above which an anchor is salted. It affects the plan but not the result.

    Null text is treated as empty. Identical rows count as duplicates of each other, and rows with
    a null or duplicate id are processed normally. Other columns are ignored, and empty input
    returns no rows.
    """
    result_df = _remove_repeated_spans(
        docs.select("doc_id", "text"), min_length, max_bucket, whole_characters=False
    )
    return result_df.select("row.doc_id", "n_bytes", "cut.spans", "cut.kept")


def strip_repeats(
    docs: DataFrame, min_length: int = 200, max_bucket: int = 1024
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeats``, preserving all columns of ``docs``.

    A character split by a span boundary is removed entirely. Documents reduced to whitespace are
    dropped. Documents without repeats are unchanged, even if their text is null or blank.
    """
    result_df = _remove_repeated_spans(
        docs, min_length, max_bucket, whole_characters=True
    )
    text = F.col("cut.kept").cast("string")
    row = F.col("row").withField("text", F.concat("row.text", text))
    should_keep = (F.size("cut.spans") == 0) | text.rlike(r"\S")
    # Use a generator because a filter would make Spark evaluate the UDF twice per text.
    return result_df.select(F.inline(F.when(should_keep, F.array(row))))


def _remove_repeated_spans(
    docs: DataFrame, min_length: int, max_bucket: int, whole_characters: bool
) -> DataFrame:
    """Return each ``row`` with its text cleared, ``n_bytes``, and the removal result in ``cut``."""
    if min_length < 1 or max_bucket < 2:
        raise SettingsError("min_length must be at least 1, and max_bucket at least 2")
    docs = spread(docs)
    key_cols = row_key("doc_id", "text")
    texts_df = docs.select(
        *key_cols, F.lit(0).alias("origin"), utf8_bytes().alias("data")
    )
    ranges_df = _find_repeated_ranges(texts_df, min_length, max_bucket)
    doc_ranges_df = ranges_df.groupBy(*ROW_KEY).agg(
        F.collect_set(F.array("origin", "end")).alias("ranges")
    )
    rows_df = docs.select(
        *key_cols,
        F.struct("*").withField("text", F.when(F.isnotnull("text"), "")).alias("row"),
        F.length(utf8_bytes()).cast("long").alias("n_bytes"),
        zstd_compress(utf8_bytes()).alias("packed"),
    )

    def remove_spans(compressed_texts: pa.Array, repeated_ranges: pa.Array) -> pa.Array:
        return _remove_spans_from_texts(
            compressed_texts, repeated_ranges, whole_characters
        )

    joined_df = shuffle_join(rows_df, doc_ranges_df, ROW_KEY, "left")
    return joined_df.select(
        "row",
        "n_bytes",
        F.arrow_udf(remove_spans, _REMOVAL_RESULT_SCHEMA)("packed", "ranges").alias(
            "cut"
        ),
    )


def _find_repeated_ranges(
    texts_df: DataFrame, window: int, max_bucket: int
) -> DataFrame:
    """Return possibly overlapping byte ranges (``origin`` to ``end``) that cover all repeats."""
    range_dfs = []
    for pass_index in range(_MAX_PASSES):
        anchor = window if pass_index else (window + 1) // 2
        skew_threshold = max_bucket if pass_index < _MAX_PASSES - 1 else float("inf")
        passages_df = _find_shared_passages(texts_df, window, anchor, skew_threshold)
        partitioned_df = passages_df.repartition("task").sortWithinPartitions("task")
        results_df = checkpoint(
            partitioned_df.mapInArrow(
                partial(_run_sort_tasks, window, anchor), _SORT_RESULT_SCHEMA
            )
        )
        range_dfs.append(results_df.where(F.isnull("data")).drop("data"))
        texts_df = results_df.where(F.isnotnull("data")).drop("end")
        if texts_df.isEmpty():
            break
    return reduce(DataFrame.union, range_dfs)


def _find_shared_passages(
    texts_df: DataFrame, window: int, anchor: int, skew_threshold: float
) -> DataFrame:
    """Return the passages whose suffixes have a non-unique anchor, each assigned to a task."""
    runs_df = texts_df.mapInArrow(partial(_find_runs, window, anchor), _RUNS_SCHEMA)
    tile_hash = F.hash(*_TEXT_KEY, F.floor(F.col("start") / TILE_BYTES))
    anchors_df = runs_df.groupBy("key").agg(
        F.sum("occurrences").alias("n"), F.min(tile_hash).alias("home")
    )
    shared_runs_df = shuffle_join(runs_df, checkpoint(anchors_df.where("n > 1")), "key")

    is_skewed = F.col("n") > skew_threshold
    # Salt a skewed anchor across all tasks if it is frequent enough. Round the slice count up to a
    # power of two so that adjacent anchors with similar counts are still routed together.
    parallel_slices = F.least(
        F.col("n") / _MIN_SLICE, F.lit(get_shuffle_partitions(texts_df))
    )
    target_slices = F.greatest(F.col("n") / skew_threshold, parallel_slices)
    n_slices = F.when(is_skewed, F.pow(2, F.ceil(F.log2(target_slices)))).otherwise(1)
    task = F.xxhash64("home", n_slices, F.pmod(tile_hash, n_slices.cast("long")))
    route = F.array("start", "end", task, is_skewed.cast("long"))
    routes_df = shared_runs_df.groupBy(*_TEXT_KEY).agg(
        F.flatten(F.collect_set(route)).alias("routes")
    )
    compressed_df = texts_df.select(
        *_TEXT_KEY, zstd_compress(F.col("data")).alias("packed")
    )
    routed_df = shuffle_join(compressed_df, routes_df, _TEXT_KEY)
    return routed_df.mapInArrow(partial(_extract_passages, window), _PASSAGES_SCHEMA)


def _find_runs(
    window: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    finder = AnchorFinder(window, anchor)
    for batch in batches:
        row_offset = 0
        for texts in batch_by_size(values(batch["data"]), len, _BATCH_BYTES // 8):
            runs = finder.runs(texts)
            # Periodic text repeats the same anchor, so collapse those runs into one row per tile.
            group_starts = np.flatnonzero(
                run_start_mask(runs["key"], runs["text"], runs["start"] // TILE_BYTES)
            )
            occurrences = np.diff(group_starts, append=len(runs))
            text_keys = batch.select(_TEXT_KEY).take(
                runs["text"][group_starts] + row_offset
            )
            yield pa.record_batch(
                dict(zip(_TEXT_KEY, text_keys.columns))
                | {
                    "start": runs["start"][group_starts].astype(np.int32),
                    "end": runs["end"][group_starts + occurrences - 1].astype(np.int32),
                    "key": runs["key"][group_starts],
                    "occurrences": occurrences.astype(np.int32),
                }
            )
            row_offset += len(texts)


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    decompress = zstandard.ZstdDecompressor().decompress

    def iter_passages() -> Iterator[tuple]:
        for row_id, tag, origin, compressed, routes in iter_rows(batches):
            text, merged_routes = decompress(compressed), []
            for start, end, *target in sorted(
                zip(*(routes[field::4] for field in range(4)))
            ):
                if merged_routes and merged_routes[-1][1:] == [start, *target]:
                    merged_routes[-1][1] = end
                else:
                    merged_routes.append([start, end, *target])
            for start, end, task, is_skewed in merged_routes:
                data = text[start : end + window - 1]
                yield task, bool(is_skewed), row_id, tag, origin + start, data

    for passage_batch in batch_by_size(
        iter_passages(), lambda passage: len(passage[-1]), _BATCH_BYTES
    ):
        columns = list(map(pa.array, zip(*passage_batch), types))
        yield pa.record_batch(columns, ["task", "crowded", *_TEXT_KEY, "data"])


def _run_sort_tasks(
    window: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield repeated ranges (null ``data``) and passages for the next pass (non-null ``data``)."""
    finder = AnchorFinder(window, anchor)
    tasks = (list(rows) for _, rows in groupby(iter_rows(batches), itemgetter(0)))
    for task_batch in batch_by_size(
        tasks, lambda rows: sum(len(row[-1]) for row in rows), _BATCH_BYTES
    ):
        _, is_skewed, ids, tags, origins, passages = zip(
            *(row for rows in task_batch for row in rows)
        )
        text, bounds = b"".join(passages), offsets(list(map(len, passages)))
        runs = finder.runs(passages)
        for field in ("start", "end", "at"):
            runs[field] += bounds[runs["text"]]
        repeated_mask, later_copy_mask = _find_duplicate_windows(text, runs, window)
        pending_mask = (
            _build_coverage_mask(runs[np.array(is_skewed)[runs["text"]]], len(text))
            & ~later_copy_mask
        )

        for mask in (repeated_mask, pending_mask):
            starts, ends = find_true_ranges(mask)
            ends = ends + window - 1
            passage_indices = np.searchsorted(bounds, starts, "right") - 1
            shift = (origins - bounds[:-1])[passage_indices]
            data = [
                text[a:b] if mask is pending_mask else None
                for a, b in zip(starts, ends)
            ]
            yield pa.record_batch(
                {
                    "id": np.array(ids, np.int64)[passage_indices],
                    "tag": np.array(tags, np.int32)[passage_indices],
                    "origin": (starts + shift).astype(np.int32),
                    "end": (ends + shift).astype(np.int32),
                    "data": pa.array(data, pa.binary()),
                }
            )


def _find_duplicate_windows(
    text: bytes, runs: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the suffixes whose window matches any other suffix, and an earlier one.

    Byte-identical runs are deduplicated before sorting, so one run represents all its copies.
    """
    runs = runs[np.argsort(runs["key"], kind="stable")]
    segments = [text[a : b + window - 1] for a, b in runs[["start", "end"]].tolist()]
    seen: dict[bytes, int] = {}
    first_indices = np.array(
        [seen.setdefault(segment, index) for index, segment in enumerate(segments)]
    )
    copy_counts = np.bincount(first_indices, minlength=len(runs))
    repeated_mask = _build_coverage_mask(
        runs[copy_counts[first_indices] > 1], len(text)
    )
    later_copy_mask = _build_coverage_mask(runs[copy_counts == 0], len(text))

    distinct_indices = np.flatnonzero(copy_counts)
    anchor_ids = np.cumsum(run_start_mask(runs["key"][distinct_indices]))
    shares_anchor = np.bincount(anchor_ids)[anchor_ids] > 1
    distinct_indices = distinct_indices[shares_anchor]
    anchor_ids = anchor_ids[shares_anchor]
    lengths = runs["end"][distinct_indices] - runs["start"][distinct_indices]
    group_starts = np.flatnonzero(run_start_mask(anchor_ids))
    batch_starts = group_starts[
        run_start_mask(offsets(lengths)[group_starts] // _SUFFIX_BATCH_SIZE)
    ]
    for low, high in pairwise([*batch_starts, len(distinct_indices)]):
        run_indices = distinct_indices[low:high]
        segment_ids, segment_offsets = explode_indices(lengths[low:high])
        text_positions = runs["start"][run_indices][segment_ids] + segment_offsets
        buffer_positions = np.arange(len(segment_ids)) + segment_ids * (window - 1)
        buckets = (
            anchor_ids[low:high][segment_ids] * window
            + runs["at"][run_indices][segment_ids]
            - text_positions
        )
        buffer = b"".join(segments[index] for index in run_indices)
        suffixes, lcp = sort_suffixes(buffer, buffer_positions, buckets, window)
        ties = np.flatnonzero(lcp == window)
        earlier, later = text_positions[
            np.searchsorted(buffer_positions, suffixes[[ties - 1, ties]])
        ]
        repeated_mask[earlier] = repeated_mask[later] = later_copy_mask[later] = True
    return repeated_mask, later_copy_mask


def _build_coverage_mask(runs: np.ndarray, length: int) -> np.ndarray:
    deltas = np.zeros(length + 1, np.int8)
    deltas[runs["start"]] += 1
    deltas[runs["end"]] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int8).view(bool)


def _remove_spans_from_texts(
    compressed_texts: pa.Array, repeated_ranges: pa.Array, whole_characters: bool
) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    removed_spans, remaining_texts = [], []
    for text, ranges in zip(
        map(decompress, values(compressed_texts)), values(repeated_ranges)
    ):
        boundaries = [0]
        for start, end in sorted(ranges or []):
            if len(boundaries) > 1 and start <= boundaries[-1]:
                boundaries[-1] = max(boundaries[-1], end)
            else:
                boundaries += [start, end]
        parts = [
            text[a:b] for a, b in zip(boundaries[::2], [*boundaries[1::2], len(text)])
        ]
        if whole_characters and ranges:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        removed_spans.append(list(zip(boundaries[1::2], boundaries[2::2])))
        remaining_texts.append(b"".join(parts))
    span_type = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    columns = [
        pa.array(removed_spans, pa.list_(span_type)),
        pa.array(remaining_texts, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])
