"""Compute stupid-backoff scores (Brants et al., 2007) by joining n-grams to their count table.

The plan is relational: explode documents into n-grams, hash-partition them, aggregate each partition
into its part of the count table, join that back to the n-grams, and sum the scores per document.
One row per n-gram would shuffle many times the corpus size, so the relations use a columnar layout:

- Documents are grouped into *blocks*. A block's n-grams are counted, sorted by hash, and packed into
  one row per *partition*. A frequent n-gram takes only one entry per block.
- A partition's rows are aggregated and merge-joined to the totals. Counts are returned in request
  order, so the keys do not need to be shuffled again.

N-grams are identified by a 64-bit hash. Nothing is pruned, sampled or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughselect.errors import SettingsError
from roughselect.llm.batches import offsets, run_start_mask, values
from roughselect.llm.columns import utf8_bytes, zstd_compress, get_shuffle_partitions

_NGRAM_SCHEMA = "partition int, block int, keys binary, counts binary"
_COUNT_SCHEMA = "block int, partition int, counts binary"
_SCORE_SCHEMA = "doc_id long, n_tokens long, n_backoffs long, log10_score double"

_START_TOKEN = np.zeros(1, np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_backoffs``, ``log10_score`` and ``perplexity`` per row.

    Counts come from ``training``. If it is omitted, each document is scored against all *other*
    rows of ``docs`` (leave-one-out), since every n-gram would otherwise match the document itself.

    Text is split on ASCII whitespace, A-Z is lowercased, and a start token is prepended. A token's
    score is the relative frequency of the longest seen n-gram ending in it, multiplied by
    ``backoff`` for each longer unseen n-gram. Unigrams score ``(count + 1) / (total + 1)``.
    ``block_bytes`` controls how much data a task holds at once, and does not affect the results.

    Null or blank text has no tokens, a score of 0 and a null perplexity. Duplicate rows count as
    separate documents and each get a result, as do null ids. Other columns are ignored, and empty
    input returns no rows.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise SettingsError("order must be positive, and backoff above 0 and at most 1")
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.lit(True).alias("scored")
    )
    if training is not None:
        texts = texts.union(
            training.select(F.col("doc_id").cast("long"), "text", F.lit(False))
        )
    total_bytes = texts.agg(F.sum(F.length(utf8_bytes()) + 16)).first()[0] or 0
    n_blocks = max(math.ceil(total_bytes / block_bytes), get_shuffle_partitions(docs))
    n_partitions = n_blocks
    leave_one_out = training is None

    # Training blocks have negative ids. They contribute counts but are not scored.
    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    block_id = F.when(F.col("scored"), bucket).otherwise(-1 - bucket).alias("block")
    blocks = texts.select(
        block_id, "doc_id", zstd_compress(utf8_bytes()).alias("packed")
    )

    def explode_ngrams(table: pa.Table) -> pa.Table:
        return _explode_block(table, order, n_partitions, leave_one_out)

    def score_block(table: pa.Table, block_counts: pa.Table) -> pa.Table:
        return _score_block(table, block_counts, order, backoff, leave_one_out)

    ngrams = blocks.groupBy("block").applyInArrow(explode_ngrams, _NGRAM_SCHEMA)
    counts = ngrams.groupBy("partition").applyInArrow(
        _aggregate_ngram_counts, _COUNT_SCHEMA
    )
    blocks_to_score = blocks if leave_one_out else blocks.where("block >= 0")
    scores = (
        blocks_to_score.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_tokens"))
    )


def _explode_block(
    table: pa.Table, order: int, n_partitions: int, leave_one_out: bool
) -> pa.Table:
    """Return a block's distinct n-grams and their counts, packed into one row per partition."""
    block_id = table["block"][0].as_py()
    tokens, _ = _hash_tokens(table)
    all_keys = np.concatenate(
        [keys[exists] for keys, exists in _iter_ngram_keys(tokens, order)]
    )
    keys, counts = np.unique(all_keys, return_counts=True)
    if block_id >= 0 and not leave_one_out:
        counts[:] = 0
    partition_ids = (
        (keys >> np.uint64(32)) * np.uint64(n_partitions) >> np.uint64(32)
    ).astype("i4")
    partition_starts = np.flatnonzero(run_start_mask(partition_ids))
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[partition_starts] = keys[partition_starts]
    return pa.table(
        {
            "partition": partition_ids[partition_starts],
            "block": np.full(len(partition_starts), block_id, np.int32),
            "keys": _pack_byte_planes(deltas, [*partition_starts, len(keys)]),
            "counts": _pack_byte_planes(counts, [*partition_starts, len(keys)]),
        }
    )


def _aggregate_ngram_counts(ngrams: pa.Table) -> pa.Table:
    """Sum a partition's n-gram counts across blocks, and return the totals for each scored block."""
    keys = [np.cumsum(deltas) for deltas in _unpack_byte_planes(ngrams["keys"])]
    sort_idx, sorted_keys = _stable_sort(np.concatenate(keys))
    group_starts = np.flatnonzero(run_start_mask(sorted_keys))
    count_table = np.add.reduceat(
        np.concatenate(_unpack_byte_planes(ngrams["counts"]))[sort_idx], group_starts
    )
    joined_counts = np.empty_like(sorted_keys)
    joined_counts[sort_idx] = np.repeat(
        count_table, np.diff(group_starts, append=len(sort_idx))
    )
    packed = _pack_byte_planes(joined_counts, offsets(list(map(len, keys))))
    block_counts = ngrams.select(["block", "partition"]).append_column("counts", packed)
    return block_counts.filter(ngrams["block"].to_numpy() >= 0)


def _score_block(
    table: pa.Table,
    block_counts: pa.Table,
    order: int,
    backoff: float,
    leave_one_out: bool,
) -> pa.Table:
    """Score every token in a block using the aggregated counts, and sum the scores per document."""
    tokens, doc_idx = _hash_tokens(table)
    counts_by_order = _counts_by_token(
        tokens, doc_idx if leave_one_out else None, block_counts, order
    )
    corpus_size = next(counts_by_order)[0]
    counts = next(counts_by_order)[0]
    frequency = (counts + 1) / (corpus_size + 1)
    backoffs = np.zeros(len(tokens))
    for higher_order_counts, exists in counts_by_order:
        context_counts = np.roll(counts, 1)
        counts = higher_order_counts
        np.divide(
            counts, np.maximum(context_counts, counts), out=frequency, where=counts > 0
        )
        backoffs += exists & (counts == 0)

    def sum_per_doc(token_values: np.ndarray | int) -> np.ndarray:
        return np.bincount(doc_idx, token_values * (tokens != _START_TOKEN), len(table))

    return pa.table(
        {
            "doc_id": table["doc_id"],
            "n_tokens": sum_per_doc(1).astype(np.int64),
            "n_backoffs": sum_per_doc(backoffs).astype(np.int64),
            "log10_score": sum_per_doc(
                np.log10(frequency) + backoffs * math.log10(backoff)
            ),
        }
    )


def _counts_by_token(
    tokens: np.ndarray, doc_idx: np.ndarray | None, block_counts: pa.Table, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of ``_iter_ngram_keys`` with each key replaced by its count.

    If ``doc_idx`` is given, occurrences in the token's own document are excluded.
    """
    *groupings, distinct_keys = zip(
        *starmap(_group_by_key, _iter_ngram_keys(tokens, order))
    )
    counts = _lookup_counts(distinct_keys, block_counts)
    del distinct_keys
    for exists, positions, is_group_start, totals in zip(*groupings, counts):
        ngram_counts = totals[np.cumsum(is_group_start, dtype=np.int32) - 1]
        if doc_idx is not None:
            in_doc_counts = np.diff(
                np.flatnonzero(is_group_start | run_start_mask(doc_idx[positions])),
                append=len(positions),
            )
            ngram_counts -= np.repeat(in_doc_counts, in_doc_counts)
        token_counts = np.zeros(len(tokens))
        token_counts[positions] = ngram_counts
        yield token_counts, exists


def _group_by_key(keys: np.ndarray, exists: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return ``exists``, n-gram positions sorted by key, a group start mask and the distinct keys."""
    sort_idx, sorted_keys = _stable_sort(keys[exists])
    is_group_start = run_start_mask(sorted_keys)
    return (
        exists,
        np.flatnonzero(exists).astype(np.int32)[sort_idx],
        is_group_start,
        sorted_keys[is_group_start],
    )


def _lookup_counts(
    distinct_keys: Sequence[np.ndarray], block_counts: pa.Table
) -> list[np.ndarray]:
    """Return the counts for each key array. ``block_counts`` covers them all, in ascending key order."""
    sort_idx, sorted_keys = _stable_sort(np.concatenate(distinct_keys))
    count_idx = np.cumsum(run_start_mask(sorted_keys), dtype=np.int32) - 1
    counts = sorted_keys.view(np.int64)
    counts[sort_idx] = np.concatenate(
        _unpack_byte_planes(block_counts.sort_by("partition")["counts"])
    )[count_idx]
    return np.split(counts, offsets(list(map(len, distinct_keys)))[1:-1])


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort the hashes, and the sorted hashes.

    Sorting values is several times faster than ``argsort``, so each index is packed into the low
    bits of its hash. A second sort fixes the rare hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    tagged_keys = keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    tagged_keys.sort()
    sort_idx = (tagged_keys & index_mask).view(np.int64)
    sorted_keys = keys[sort_idx]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        fixup_idx = np.argsort(sorted_keys, kind="stable")
        return sort_idx[fixup_idx], sorted_keys[fixup_idx]
    return sort_idx, sorted_keys


def _hash_tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes, with a start token before each text, and each token's row index."""
    parts = []
    for text in map(zstandard.ZstdDecompressor().decompress, values(table["packed"])):
        words = text.lower().split()
        parts += [
            _START_TOKEN,
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64),
        ]
    tokens = np.concatenate(parts)
    return tokens, np.cumsum(tokens == _START_TOKEN, dtype=np.int32) - 1


def _iter_ngram_keys(
    tokens: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 0 to ``order``, yield the key of the n-gram ending at each token and a validity mask.

    All words share the same 0-gram key, so its count is the corpus size.
    """
    is_word = tokens != _START_TOKEN
    keys = np.ones(len(tokens), np.uint64)
    exists = np.ones(len(tokens), bool)
    yield keys, is_word
    for _ in range(order):
        keys = (np.roll(keys, 1) + tokens) * _HASH_MULTIPLIER
        keys ^= keys >> np.uint64(29)
        yield keys, exists
        exists = is_word & np.roll(exists, 1)


def _pack_byte_planes(numbers: np.ndarray, bounds: np.ndarray | list[int]) -> pa.Array:
    """Compress each slice of ``numbers`` one byte plane at a time, so leading zeros compress away."""
    compressor = zstandard.ZstdCompressor(1)
    packed = []
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    for start, end in pairwise(bounds):
        stream = compressor.compressobj(8 * int(end - start))
        blocks = [
            stream.compress(plane.tobytes())
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes[:, start:end]
        ]
        packed.append(b"".join(blocks) + stream.flush())
    return pa.array(packed, pa.binary())


def _unpack_byte_planes(column: pa.ChunkedArray) -> list[np.ndarray]:
    planes = map(zstandard.ZstdDecompressor().decompress, values(column))
    return [
        np.frombuffer(data, np.uint8).reshape(8, -1).T.ravel().view("<u8")
        for data in planes
    ]
