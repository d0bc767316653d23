"""Generate candidate document-item pairs for a benchmark that is too large to broadcast.

Both sides are exploded into hashed seeds (token n-grams) and shuffle-joined. Joining on all seeds
would pair every document containing a common phrase with every item containing it. Prefix filtering
avoids this: each item drops its seeds that are most frequent in the corpus, as long as the dropped
seeds alone cover too little of the item to form a match. Any document that contains the item must
then share at least one of the remaining seeds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roughselect.llm.batches import values
from roughselect.llm.columns import ROW_KEY, shuffle_join
from roughselect.llm.seed_index import SEED_HASH_BASE, tokenize
from roughselect.plans.joins import lookup_join
from roughselect.plans.reuse import checkpoint


def candidate_pairs(
    docs: DataFrame,
    items: DataFrame,
    min_match: int,
    min_coverage: float,
    filter_bytes: int,
) -> DataFrame:
    """Return distinct (``ROW_KEY``, ``item``) candidate pairs, a superset of the true matches.

    Both DataFrames store their text in ``data``. A bitmap filter of ``filter_bytes`` bytes drops
    most seeds that occur in no item before the shuffle. Neither the bitmap size nor hash collisions
    can cause false negatives.
    """
    hashed = items.select("item", _seeds(min_match).alias("seeds"))
    n_tokens = (F.size("seeds") + min_match - 1).alias("n_tokens")
    item_seeds = checkpoint(
        hashed.select("item", n_tokens, F.posexplode("seeds").alias("at", "seed"))
    )
    filtered_seeds = _seeds(min_match, _build_seed_bitmap(item_seeds, filter_bytes))
    doc_seeds = checkpoint(
        docs.select(*ROW_KEY, F.explode(filtered_seeds).alias("seed"))
    )

    doc_frequencies = doc_seeds.groupBy("seed").agg(F.count("*").alias("n_docs"))
    shared_seeds = checkpoint(lookup_join(item_seeds, doc_frequencies, ["seed"]))
    rare_seeds = checkpoint(_select_rare_seeds(shared_seeds, min_match, min_coverage))
    return (
        shuffle_join(doc_seeds, rare_seeds, "seed").select(*ROW_KEY, "item").distinct()
    )


def _select_rare_seeds(
    shared_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select each item's rarest seeds until the rest cannot reach ``min_coverage`` on their own.

    Each token takes the rank of its most frequent seed, so the seeds above a given rank cover
    exactly the tokens above that rank.
    """
    ranked = shared_seeds.withColumn("rank", F.struct("n_docs", "seed"))
    token_pos = F.explode(F.sequence("at", F.col("at") + min_match - 1))
    by_token = ranked.withColumn("token", token_pos).groupBy(
        "item", "n_tokens", "token"
    )
    n_covered = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("rank")))
    rank_cutoffs = (
        by_token.agg(F.max("rank").alias("rank"))
        .withColumn("coverage", n_covered / F.col("n_tokens"))
        .where(F.col("coverage") >= min_coverage)
        .groupBy("item")
        .agg(F.max("rank").alias("highest"))
    )
    rare_seeds = shuffle_join(ranked, rank_cutoffs, "item").where(
        F.col("rank") <= F.col("highest")
    )
    return rare_seeds.select("item", "seed").distinct()


def _seeds(min_match: int, bitmap: np.ndarray | None = None) -> Column:
    """Return the seed hashes of ``data`` in order, or only the distinct ones set in ``bitmap``."""

    def hash_seeds(data: bytes) -> np.ndarray:
        tokens = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, tokenize(data))), "u8"
        )
        hashes = np.zeros(max(0, len(tokens) - min_match + 1), np.uint64)
        for offset in range(min_match):
            hashes = (hashes + tokens[offset : offset + len(hashes)]) * SEED_HASH_BASE
        seeds = hashes.view(np.int64)
        if bitmap is None:
            return seeds
        flags = (bitmap[(seeds >> 6) % len(bitmap)] >> (seeds & 63)) & 1
        return np.unique(seeds[flags == 1])

    def hash_seeds_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(hash_seeds, values(texts)), pa.list_(pa.int64()))

    return F.arrow_udf(hash_seeds_batch, "array<long>")("data")


def _build_seed_bitmap(seeds: DataFrame, n_bytes: int) -> np.ndarray:
    """Build a bitmap with a bit set for each ``seed``. Collects at most one row per 64-bit word."""
    bitmap = np.zeros(max(1, n_bytes // 8), np.int64)
    word_idx = F.pmod(F.shiftright("seed", 6), F.lit(len(bitmap))).alias("word")
    bits = F.bit_or(F.expr("shiftleft(1L, int(seed & 63))")).alias("bits")
    words = seeds.groupBy(word_idx).agg(bits).toArrow()
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap
