"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Two fingerprints within Hamming distance ``d`` differ in at most ``d`` blocks and are identical in
the rest. Each combination of ``d`` masked blocks yields one join key (Manku, Jain and Das Sarma,
2007). Oversized buckets are split recursively by applying the same scheme to their masked bits,
which avoids join skew without losing any pairs.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughselect.errors import SettingsError
from roughselect.functions.literals import nested_literal, create_literal_df
from roughselect.llm.batches import values
from roughselect.llm.columns import ROW_KEY, utf8_bytes, row_key, shuffle_join
from roughselect.llm.components import connected_components
from roughselect.plans.parallelism import spread
from roughselect.plans.reuse import checkpoint

_FINGERPRINT_BITS = 64
_ALL_BITS = -1
# At distance 2 this gives 15 keys of about 43 bits, so collisions are rare among billions of texts.
_BLOCKS_PER_KEY = 4
_MASK_LISTS_TYPE = "array<array<long>>"
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of UTF-8 bytes as a signed long.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in the
    XXH64 hash (seed 42) of more than half the shingles, counting duplicates. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text, shingle_words) for text in values(texts)), pa.int64()
        )

    return F.arrow_udf(simhash_batch, "long")(text)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its smallest non-null ``doc_id``, or null if it has none. Null and blank texts
    have fingerprint 0 and are linked like any other text. Duplicate rows are preserved. Other
    columns are ignored, and empty input produces no rows.
    """
    clustered = checkpoint(_with_components(docs, shingle_words, max_distance))
    component_ids = checkpoint(
        clustered.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return shuffle_join(clustered, component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per ``find_near_duplicates`` component, with all columns.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last.
    """
    sort_key = F.struct(F.isnull("doc_id"), *ROW_KEY)
    clustered = _with_components(docs, shingle_words, max_distance)
    canonical_keys = (
        clustered.groupBy("group")
        .agg(F.min(sort_key).alias("best"))
        .select("best.id", "best.tag")
    )
    keyed_docs = docs.select(*row_key("doc_id", "text"), F.struct("*").alias("row"))
    canonical_docs = shuffle_join(keyed_docs, canonical_keys, ROW_KEY, "left_semi")
    return canonical_docs.dropDuplicates(list(ROW_KEY)).select("row.*")


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 256
) -> DataFrame:
    """Return all pairs ``left < right`` of ``fingerprint`` values within ``max_distance`` bits.

    Buckets larger than ``max_bucket_size`` are split further. This threshold affects only the query
    plan, not the result.
    """
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise SettingsError(
            "max_distance must be at least 0, and 2^max_distance <= max_bucket"
        )
    bucket_cols = ["ignored", "shared"]
    pending = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("free", F.lit(_ALL_BITS))
    )
    pending_masks = [_ALL_BITS]
    pairs = create_literal_df(fingerprints.sparkSession, [], "left long, right long")
    while pending_masks:
        submasks = nested_literal(
            [_masks(mask, max_distance) for mask in pending_masks], _MASK_LISTS_TYPE
        )
        mask_idx = F.array_position(
            nested_literal(pending_masks, "array<long>"), F.col("free")
        ).cast("int")
        exploded = pending.withColumn(
            "ignored", F.explode(F.element_at(submasks, mask_idx))
        )
        key_bits = (
            F.col("fingerprint").bitwiseAND(F.bitwise_not("ignored")).alias("shared")
        )
        keyed = exploded.select("fingerprint", "ignored", key_bits)
        if len(pending_masks) > 1:
            # Deduplicate because different oversized buckets can produce the same sub-bucket.
            keyed = keyed.distinct()
        bucket_sizes = checkpoint(keyed.groupBy(bucket_cols).count().where("count > 1"))
        members = checkpoint(shuffle_join(keyed, bucket_sizes, bucket_cols))

        is_oversized = F.col("count") > max_bucket_size
        left, right = (
            members.where(~is_oversized).select(
                *bucket_cols, F.col("fingerprint").alias(side)
            )
            for side in ("left", "right")
        )
        is_similar = (
            F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= max_distance
        )
        matches = shuffle_join(left, right, bucket_cols).where(
            (F.col("left") < F.col("right")) & is_similar
        )
        pairs = pairs.union(matches.select("left", "right"))

        pending = members.where(is_oversized).select(
            "fingerprint", F.col("ignored").alias("free")
        )
        pending_masks = [
            row[0]
            for row in bucket_sizes.where(is_oversized)[["ignored"]]
            .distinct()
            .collect()
        ]
    return pairs.distinct()


def _with_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ID, fingerprint and ``group``, its component's minimum fingerprint."""
    if shingle_words < 1:
        raise SettingsError("a shingle needs at least one word")
    fingerprints = checkpoint(
        spread(docs.select("doc_id", "text")).select(
            *row_key("doc_id", "text"),
            "doc_id",
            fingerprint(utf8_bytes(), shingle_words).alias("fingerprint"),
        )
    )
    roots = connected_components(find_similar_pairs(fingerprints, max_distance))
    joined = shuffle_join(
        fingerprints, roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return joined.withColumn("group", F.coalesce("root", "fingerprint"))


def _masks(parent_mask: int, max_distance: int) -> list[int]:
    """Split ``parent_mask`` into blocks and return every union of ``max_distance``, as longs."""
    bit_values = [1 << bit for bit in range(_FINGERPRINT_BITS - 1)] + [
        -1 << _FINGERPRINT_BITS - 1
    ]
    set_bits = [bit_value for bit_value in bit_values if parent_mask & bit_value]
    n_blocks = min(len(set_bits), max_distance + _BLOCKS_PER_KEY)
    blocks = [sum(set_bits[block::n_blocks]) for block in range(n_blocks)]
    return list(map(sum, combinations(blocks, max_distance)))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(42))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])
