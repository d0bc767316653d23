"""Block-based feature selection on a sparse table, where each row lists its binary features.

The number of such features, e.g. the words of a corpus, grows with the data, so the shuffles,
blocks and reducts are all DataFrames. Cost scales with the non-zero entries: rows that have none
of a candidate's features, which is nearly all of them, are counted by subtraction.

Nearly all features are rare. Each is shuffled together with its posting list (its row IDs), and a
task receives a contiguous segment of the shuffled order and solves the blocks in it locally. The
few remaining blocks, which contain a frequent feature or span two segments, are aggregated per
row shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from hashlib import md5
from itertools import accumulate, batched
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roughselect.errors import SettingsError
from roughselect.functions.grouping import (
    flatten_list_column,
    coalesce_batches,
    numbered,
    assign_slots,
    sum_by_key,
    sum_by_position,
)
from roughselect.functions.literals import nested_literal, create_literal_df
from roughselect.operators.blocks import DEFAULT_SEED
from roughselect.operators.measures import weighted_count_if
from roughselect.operators.search import (
    MAX_CANDIDATES,
    check_candidate_limit,
    count_candidates,
)
from roughselect.plans.joins import lookup_join
from roughselect.plans.parallelism import n_cores
from roughselect.plans.reuse import checkpoint
from roughselect.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__, numbered.__module__)

_BLOCK = ["iteration", "block"]
_CANDIDATE = [*_BLOCK, "subset"]
_MAX_RARE_ROWS = 1 << 14
_ROWS_PER_SHARD = 1 << 14
_SCORES_PER_GROUP = 1 << 20
_ENTRIES_PER_GROUP = 1 << 20
_GROUPS_PER_TASK = 8


class _LabelRuns(NamedTuple):
    """Run-length encoded labels: run ``ends``, label ``codes`` per run, and ``sizes`` per label."""

    ends: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray


def select_sparse(
    rows: DataFrame,
    width: int = 4,
    n_iterations: int = 10,
    seed: int = DEFAULT_SEED,
    limit: int = MAX_CANDIDATES,
) -> DataFrame:
    """Return each ``feature`` with its row count ``n_rows``, ``votes`` and ``selected`` flag.

    ``rows`` must have ``features``, an array of names, and a ``label``. Null labels and null names
    are ignored, a null array is treated as empty, and duplicate rows each count. Every iteration
    splits the shuffled features into blocks of ``width``, drops the remainder and selects one
    reduct per block. A block may have up to ``limit`` candidate subsets.
    """
    if width < 2 or n_iterations < 1:
        raise SettingsError("width must be at least 2, and n_iterations positive")
    check_candidate_limit(count_candidates(width), limit)
    feature_names = F.array_distinct(F.array_compact("features")).alias("features")
    index_df = checkpoint(
        _build_inverted_index(
            rows.where(F.isnotnull("label")).select("label", feature_names)
        )
    )
    postings_df, label_runs = _assign_shard_offsets(index_df)
    features_df = checkpoint(_features(postings_df))

    segments_df = checkpoint(
        _select_per_segment(features_df, label_runs, width, n_iterations, seed)
    )
    positions_df = segments_df.select(
        "iteration", F.inline(F.arrays_zip("feature", "place"))
    )
    positions_df = checkpoint(_with_blocks(positions_df, width))
    label_sizes = enumerate(label_runs.sizes.tolist())
    label_sizes_df = create_literal_df(
        rows.sparkSession, label_sizes, "label bigint, label_size bigint"
    )
    scores_df = _score_subsets(
        _aggregate_patterns(postings_df, positions_df, label_runs, width),
        label_sizes_df,
        width,
    )
    selected_df = _pick_reducts(scores_df, positions_df, seed).union(
        segments_df.select(F.explode("picked"))
    )
    votes_df = selected_df.withColumn("vote", F.lit(1))
    return (
        features_df.drop("rows")
        .unionByName(votes_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.max("n_rows").alias("n_rows"), F.count("vote").cast("int").alias("votes")
        )
        .withColumn("selected", F.col("votes") == n_iterations)
    )


def _build_inverted_index(rows: DataFrame) -> DataFrame:
    """Build a per-shard inverted index from each ``feature`` to the ``offsets`` of its rows.

    A shard starts at row ``first`` of partition ``part`` and is sorted by label. Each ``label``
    also gets a posting list, with a null feature.
    """
    rows_per_shard = _ROWS_PER_SHARD

    def build_postings(values, offsets):
        encoded = values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        bounds = np.append(0, np.cumsum(np.bincount(codes))).astype(np.int32)
        entries = np.sort(codes.astype(np.int64) << 16 | offsets).astype(np.int16)
        return encoded.dictionary, pa.ListArray.from_arrays(bounds, entries)

    def index_shards(batches):
        shard_start = 0
        for chunk in coalesce_batches(batches, rows_per_shard // 2):
            for chunk_offset in range(0, len(chunk), rows_per_shard):
                shard = chunk.slice(chunk_offset, rows_per_shard).sort_by("label")
                offsets = np.arange(len(shard))
                entry_offsets = offsets.repeat(_list_lengths(shard, "features"))
                names, feature_postings = build_postings(
                    flatten_list_column(shard, "features"), entry_offsets
                )
                labels, label_postings = build_postings(
                    shard["label"].combine_chunks(), offsets
                )
                for columns in (
                    (names, pa.nulls(len(names), labels.type), feature_postings),
                    (pa.nulls(len(labels), names.type), labels, label_postings),
                ):
                    shard_key = [
                        pa.repeat(n, len(columns[0]))
                        for n in (shard["part"][0], shard_start)
                    ]
                    yield pa.record_batch(
                        dict(zip(column_types, [*columns, *shard_key]))
                    )
                shard_start += len(shard)

    column_types = {
        "feature": "string",
        "label": dict(rows.dtypes)["label"],
        "offsets": "array<smallint>",
        "part": "int",
        "first": "bigint",
    }
    schema = ", ".join(map(" ".join, column_types.items()))
    return rows.withColumn("part", F.spark_partition_id()).mapInArrow(
        index_shards, schema
    )


def _assign_shard_offsets(index_df: DataFrame) -> tuple[DataFrame, _LabelRuns]:
    """Return the feature posting lists with their shard's global ``start``, and the label runs.

    Collects one count per shard and label to the driver.
    """
    label_postings_df = index_df.where(F.isnull("feature"))
    runs = label_postings_df.selectExpr(
        "part", "first", "offsets[0]", "size(offsets) AS n", "label"
    )
    runs, label_codes = sorted(runs.collect()), {}
    lengths = np.array([run.n for run in runs], np.int64)
    labels = np.array(
        [label_codes.setdefault(run.label, len(label_codes)) for run in runs], np.int64
    )
    partition_ids = np.array([run.part for run in runs], np.int64)
    partition_starts = [
        0,
        *np.cumsum(
            sum_by_position(partition_ids, partition_ids.max(initial=0) + 1, lengths)
        ).tolist(),
    ]
    shard_start = (
        nested_literal(partition_starts, "array<bigint>")[F.col("part")]
        + F.col("first")
    ).alias("start")
    postings_df = index_df.where(F.isnotnull("feature")).select(
        "feature", shard_start, "offsets"
    )
    return postings_df, _LabelRuns(
        np.cumsum(lengths), labels, sum_by_position(labels, len(label_codes), lengths)
    )


def _features(postings_df: DataFrame) -> DataFrame:
    """Return each ``feature`` with its ``n_rows`` and, if it is rare, its row IDs in ``rows``."""
    n_tasks = max(n_cores(postings_df), postings_df.count() // _ENTRIES_PER_GROUP)
    n_rows = F.sum(F.size("offsets")).over(Window.partitionBy("feature"))
    row_ids = F.transform("offsets", lambda offset: F.col("start") + offset)
    rare_row_ids = F.flatten(
        F.collect_list(F.when(F.col("n_rows") <= _MAX_RARE_ROWS, row_ids))
    )
    counted_df = postings_df.repartition(n_tasks, "feature").withColumn(
        "n_rows", n_rows
    )
    return counted_df.groupBy("feature", "n_rows").agg(rare_row_ids.alias("rows"))


def _select_per_segment(
    features: DataFrame, known: _LabelRuns, width: int, n_iterations: int, seed: int
) -> DataFrame:
    """Return one row per segment of each ``iteration``, with its selected features in ``picked``.

    The ``feature`` and ``place`` arrays list the members of blocks that could not be solved
    locally. Hashes are uniform, so equal hash ranges give balanced segments. Only the segment
    sizes are collected to the driver.
    """
    n_features, n_entries = features.agg(F.count("*"), F.sum(F.size("rows"))).first()
    n_scores = n_features * count_candidates(width)
    n_segments = 1 + max(
        n_scores // _SCORES_PER_GROUP, (n_entries or 0) // _ENTRIES_PER_GROUP
    )
    shuffle_hash = F.md5(F.concat_ws(":", F.lit(seed), "iteration", "feature"))
    segment = F.shiftright(
        F.conv(F.substring(shuffle_hash, 1, 8), 16, 10).cast("long") * n_segments, 32
    )
    iterations = F.explode(F.sequence(F.lit(0), F.lit(n_iterations - 1)))
    replicated_df = features.withColumn("iteration", iterations).select(
        (F.col("iteration") * n_segments + segment).alias("stretch"), "feature", "rows"
    )
    segment_sizes = dict(sorted(replicated_df.groupBy("stretch").count().collect()))
    segment_starts = dict(
        zip(segment_sizes, accumulate(segment_sizes.values(), initial=0))
    )

    def select_in_segment(members):
        segment_id = members["stretch"][0].as_py()
        iteration, start = divmod(segment_starts[segment_id], n_features)
        prefix = f"{seed}:{iteration}:".encode()
        names = members["feature"].cast(pa.binary()).to_numpy()
        order = _argsort_digests(
            _md5_digests([prefix + name for name in names.tolist()])
        )
        positions = start + np.arange(len(order))
        blocks = positions // width - start // width
        n_rare = np.bincount(blocks, _list_lengths(members, "rows")[order] > 0)
        is_local = n_rare[blocks] == width
        is_deferred = ~is_local & (positions < n_features // width * width)
        scores = _score_blocks_locally(members.take(order[is_local]), known, width)
        selected = _pick_reducts_locally(
            scores, names[order[is_local]], positions[is_local], width, prefix
        )
        return pa.table(
            {
                "iteration": pa.array([iteration], pa.int32()),
                "picked": pa.array([selected], pa.list_(pa.string())),
                "feature": pa.array([names[order[is_deferred]]], pa.list_(pa.string())),
                "place": pa.array([positions[is_deferred]], pa.list_(pa.int64())),
            }
        )

    n_tasks = max(n_cores(features), len(segment_starts) // _GROUPS_PER_TASK)
    schema = "iteration int, picked array<string>, feature array<string>, place array<bigint>"
    return (
        replicated_df.repartition(n_tasks, "stretch")
        .groupBy("stretch")
        .applyInArrow(select_in_segment, schema)
    )


def _list_lengths(rows: pa.Table, column: str) -> np.ndarray:
    return rows[column].combine_chunks().value_lengths().fill_null(0).to_numpy()


def _count_patterns(
    positions: np.ndarray, rows: np.ndarray, known: _LabelRuns, width: int
) -> tuple[np.ndarray, ...]:
    """Count the ``rows`` that have the features at ``positions``, by block, pattern and label."""
    n_rows = int(known.sizes.sum())
    n_labels = len(known.sizes)
    blocks = positions // width
    entries = np.sort((blocks * n_rows + rows) << 6 | positions - blocks * width)
    group_starts = np.flatnonzero(np.diff(entries >> 6, prepend=-1) != 0)
    patterns = np.bitwise_or.reduceat(1 << (entries & 63), group_starts)
    blocks, rows = np.divmod(entries[group_starts] >> 6, n_rows)
    labels = known.codes[np.searchsorted(known.ends, rows, side="right")]
    keys = (blocks * n_labels + labels) << width | patterns
    keys, counts = sum_by_key(keys, int(keys.max(initial=0)) + 1, 1)
    blocks, labels = np.divmod(keys >> width, n_labels)
    return blocks, keys & (1 << width) - 1, labels, counts


def _score_blocks_locally(
    members: pa.Table, known: _LabelRuns, width: int
) -> np.ndarray:
    """Score consecutive blocks of ``members`` like :func:`_score_subsets`, one row per bitmask."""
    positions = np.arange(len(members)).repeat(_list_lengths(members, "rows"))
    row_ids = flatten_list_column(members, "rows").to_numpy()
    blocks, patterns, labels, counts = _count_patterns(positions, row_ids, known, width)
    n_blocks = len(members) // width
    n_labels = len(known.sizes)
    group_ids, keys = numbered(blocks * n_labels + labels)
    group_blocks = keys // n_labels
    label_sizes = known.sizes[keys % n_labels]
    scores = np.zeros((count_candidates(width), n_blocks), np.int64)
    for subset in range(1, len(scores) + 1 if n_blocks else 0):
        covered_counts = np.where(patterns & subset, counts, 0)
        class_ids, keys = assign_slots(
            blocks << width | patterns & subset, n_blocks << width
        )
        sample_label = np.zeros(len(keys), np.int64)
        is_mixed = np.zeros(len(keys), bool)
        sample_label[class_ids] = labels
        is_mixed[class_ids[sample_label[class_ids] != labels]] = True
        covered_label_blocks = group_blocks[
            sum_by_position(group_ids, len(label_sizes), covered_counts) == label_sizes
        ]
        uncovered_is_pure = (
            np.bincount(covered_label_blocks, minlength=n_blocks) == n_labels - 1
        )
        n_uncovered = known.sizes.sum() - sum_by_position(
            blocks, n_blocks, covered_counts
        )
        n_pure = sum_by_position(
            blocks, n_blocks, covered_counts * ~is_mixed[class_ids]
        )
        scores[subset - 1] = n_pure + n_uncovered * uncovered_is_pure
    return scores


def _pick_reducts_locally(
    scores: np.ndarray,
    names: np.ndarray,
    positions: np.ndarray,
    width: int,
    prefix: bytes,
) -> list[bytes]:
    """Select a reduct for each consecutive block of ``names``, like :func:`_pick_reducts`.

    ``scores`` is the output of :func:`_score_blocks_locally`.
    """
    subset_sizes = np.array(
        [subset.bit_count() for subset in range(1, len(scores) + 1)]
    )
    ranks = scores * width - subset_sizes[:, None]
    is_best = ranks == ranks.max(axis=0)
    members = names.reshape(-1, width)
    block_prefixes = [
        b"%b%d:" % (prefix, block) for block in (positions[::width] // width).tolist()
    ]
    block_prefixes = np.array(block_prefixes, object)
    has_tie = is_best.sum(axis=0) > 1
    best_indices = is_best.argmax(axis=0)
    min_hashes = np.full(len(members), b"\xff" * 16, "S16")
    bits = 1 << np.arange(width)
    for subset_index in np.flatnonzero((is_best & has_tie).any(axis=1)):
        blocks = np.flatnonzero(is_best[subset_index] & has_tie)
        sorted_names = np.sort(
            members[blocks][:, (subset_index + 1) & bits != 0], axis=1
        )
        subsets = map(b",".join, zip(*sorted_names.T.tolist()))
        hashes = _md5_digests(map(add, block_prefixes[blocks].tolist(), subsets))
        is_lower = hashes < min_hashes[blocks]
        best_indices[blocks[is_lower]], min_hashes[blocks[is_lower]] = (
            subset_index,
            hashes[is_lower],
        )
    return members[(best_indices[:, None] + 1) & bits != 0].tolist()


def _md5_digests(values: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join([md5(value).digest() for value in values]), "S16")


def _argsort_digests(digests: np.ndarray) -> np.ndarray:
    """Argsort ``digests``. Presorting on the first 8 bytes as integers makes the full sort cheap."""
    order = np.argsort(digests.view(">u8")[::2].astype(np.uint64))
    return order[np.argsort(digests[order], kind="stable")]


def _with_blocks(positions_df: DataFrame, width: int) -> DataFrame:
    """Add the ``block`` of each position (``place``) and its ``bit`` index within that block."""
    return positions_df.selectExpr(
        "*", f"place div {width} AS block", f"int(place % {width}) AS bit"
    )


def _aggregate_patterns(
    postings_df: DataFrame, positions_df: DataFrame, known: _LabelRuns, width: int
) -> DataFrame:
    """Count ``n_rows`` per block, label and non-zero ``pattern`` (bitmask of present features)."""
    pattern_keys = [*_BLOCK, "pattern", "label"]

    def count_shard_patterns(postings):
        block_indices, blocks = numbered(postings["block"].to_numpy())
        local_positions = (block_indices * width + postings["bit"].to_numpy()).repeat(
            _list_lengths(postings, "offsets")
        )
        row_ids = flatten_list_column(postings, "offsets").to_numpy() + np.int64(
            postings["start"][0].as_py()
        )
        block_indices, *columns = _count_patterns(
            local_positions, row_ids, known, width
        )
        iteration = np.full(
            len(block_indices), postings["iteration"][0].as_py(), np.int32
        )
        return pa.table(
            [iteration, blocks[block_indices], *columns], [*pattern_keys, "n_rows"]
        )

    joined_df = lookup_join(postings_df, positions_df.drop("place"), ["feature"])
    shard_sizes_df = joined_df.groupBy("iteration", "start").agg(
        F.sum(F.size("offsets")).alias("n")
    )
    max_entries, n_entries = shard_sizes_df.agg(F.max("n"), F.sum("n")).first()
    n_splits = math.ceil((max_entries or 1) / _ENTRIES_PER_GROUP)
    n_tasks = max(
        n_cores(joined_df), (n_entries or 0) // (_ENTRIES_PER_GROUP * _GROUPS_PER_TASK)
    )
    group_keys = ["iteration", "start", "part"]
    split_df = joined_df.withColumn("part", F.col("block") % n_splits).drop("feature")
    schema = "iteration int, block bigint, pattern bigint, label bigint, n_rows bigint"
    partial_counts_df = (
        split_df.repartition(n_tasks, *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(count_shard_patterns, schema)
    )
    return partial_counts_df.groupBy(*pattern_keys).agg(F.sum("n_rows").alias("n_rows"))


def _score_subsets(patterns_df: DataFrame, labels: DataFrame, width: int) -> DataFrame:
    """Compute the ``pos_count`` of each ``subset`` of each block. Subsets are bitmasks."""
    n_labels, n_rows = labels.agg(F.count("*"), F.sum("label_size")).first()
    subsets = F.explode(F.sequence(F.lit(1), F.lit(count_candidates(width))))
    class_window = Window.partitionBy(*_CANDIDATE, "pattern")
    per_label_df = (
        lookup_join(checkpoint(patterns_df), labels, ["label"])
        .repartition(*_BLOCK)
        .withColumn("subset", subsets)
        .withColumn("pattern", F.expr("pattern & subset"))
        .where("pattern != 0")
        .withColumn(
            "pure",
            F.min("label").over(class_window) == F.max("label").over(class_window),
        )
        .groupBy(*_CANDIDATE, "label", "label_size")
        .agg(
            F.sum("n_rows").alias("n_having"),
            weighted_count_if(F.col("pure")).alias("n_pure"),
        )
    )
    # Rows with none of the subset's features share one label if all other labels are fully covered.
    uncovered_is_pure = (
        F.count_if(F.col("n_having") == F.col("label_size")) == n_labels - 1
    )
    n_uncovered_pure = F.when(
        uncovered_is_pure, (n_rows or 0) - F.sum("n_having")
    ).otherwise(0)
    return per_label_df.groupBy(_CANDIDATE).agg(
        (F.sum("n_pure") + n_uncovered_pure).alias("pos_count")
    )


def _pick_reducts(
    scores_df: DataFrame, positions_df: DataFrame, seed: int
) -> DataFrame:
    """Select a reduct for each block and return one row per ``feature`` in it."""
    members = F.sort_array(F.collect_list(F.struct("feature", "bit"))).alias("members")
    candidates_df = scores_df.join(
        positions_df.groupBy(_BLOCK).agg(members).hint("merge"), _BLOCK
    )
    names = F.filter("members", lambda member: F.bit_get("subset", member["bit"]) == 1)[
        "feature"
    ]
    tiebreaker = F.md5(
        F.concat_ws(":", F.lit(seed), *_BLOCK, F.array_join("names", ","))
    )
    best_subset = F.min_by(
        "names", F.struct(-F.col("pos_count"), F.size("names"), tiebreaker)
    )
    reducts_df = (
        candidates_df.withColumn("names", names)
        .groupBy(_BLOCK)
        .agg(best_subset.alias("names"))
    )
    return reducts_df.select(F.explode("names").alias("feature"))
