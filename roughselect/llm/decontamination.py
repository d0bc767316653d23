"""Detect benchmark contamination in documents, including items with reordered passages.

Documents are hash-joined to benchmark items on *seeds*, n-grams of ``min_match`` tokens. Pairs
whose seeds could cover enough of the item are tiled (see ``tiling``) and scored by the fraction of
the item's tokens that the tiles cover. A small benchmark is broadcast, so the corpus is read once
and never shuffled. A larger one stays distributed and uses a shuffle join (see ``seed_join``).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from roughselect.errors import SettingsError
from roughselect.llm.batches import batch_by_size, values
from roughselect.llm.columns import ROW_KEY, utf8_bytes, row_key, shuffle_join
from roughselect.llm.seed_index import SeedIndex
from roughselect.llm.seed_join import candidate_pairs
from roughselect.plans.bounds import measure_bytes
from roughselect.plans.joins import lookup_join
from roughselect.plans.parallelism import spread
from roughselect.plans.reuse import checkpoint

_MATCHES_TYPE = (
    "array<struct<item_id: long, coverage: double, "
    "tiles: array<struct<item_token: int, doc_token: int, length: int>>>>"
)
_BYTES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching benchmark items against documents.

    An item matches if tiles of at least ``min_match`` tokens cover ``min_coverage`` of it.
    ``index_bytes`` is how much benchmark text a task holds in memory; it does not affect results.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    index_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if min(self.min_match, self.index_bytes) < 1 or not 0 < self.min_coverage <= 1:
            raise SettingsError("sizes must be positive, and min_coverage in (0, 1]")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id`` and ``matches``, the benchmark items found in each document.

    ``benchmark`` has the columns ``item_id`` and ``text``. Each match contains the ``item_id``, its
    ``coverage`` and the ``tiles`` as token positions. Tokens are case-folded alphanumeric runs.
    Null items and items shorter than ``min_match`` never match, and duplicate items count once.
    Null or empty texts have no matches. Duplicate rows and rows with null ids each get a result,
    other columns are ignored, and an empty input returns no rows.
    """
    texts = spread(docs.select("doc_id", "text"))
    items = _prepare_benchmark_items(benchmark)
    if measure_bytes(items) <= settings.index_bytes:
        return texts.select(
            "doc_id", F.sort_array(_broadcast_matches(items, settings)).alias("matches")
        )
    matches = _shuffle_join_matches(texts, items, settings)
    matches_by_doc = checkpoint(
        matches.groupBy(*ROW_KEY).agg(F.collect_set("match").alias("found"))
    )
    keyed_docs = texts.select(*row_key("doc_id", "text"), "doc_id")
    joined = shuffle_join(keyed_docs, matches_by_doc, ROW_KEY, "left")
    return joined.select(
        "doc_id", F.sort_array(F.coalesce("found", F.array())).alias("matches")
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would match, preserving all columns."""
    items = _prepare_benchmark_items(benchmark)
    if measure_bytes(items) <= settings.index_bytes:
        return docs.where(F.size(_broadcast_matches(items, settings)) == 0)
    contaminated_keys = (
        _shuffle_join_matches(docs, items, settings).select(*ROW_KEY).distinct()
    )
    keyed_docs = docs.select(*row_key("doc_id", "text"), F.struct("*").alias("row"))
    return shuffle_join(
        keyed_docs, checkpoint(contaminated_keys), ROW_KEY, "left_anti"
    ).select("row.*")


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(
        F.col("item_id").cast("long"), utf8_bytes().alias("data")
    ).distinct()


def _broadcast_matches(items: DataFrame, settings: MatchSettings) -> Column:
    """Match the ``text`` column against ``items``, which must be small enough to broadcast."""
    index = SeedIndex(items.collect(), settings.min_match, settings.min_coverage)
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_TYPE))

    def match_batch(texts: pa.Array) -> pa.Array:
        batch_results = map(
            index.matches, batch_by_size(values(texts), len, _BYTES_PER_BATCH)
        )
        return pa.array(list(chain.from_iterable(batch_results)), arrow_type)

    return F.arrow_udf(match_batch, _MATCHES_TYPE)(utf8_bytes())


def _shuffle_join_matches(
    docs: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return ``ROW_KEY`` and ``match`` for each item found in a document, without collecting items.

    Each document's candidate items are processed in blocks of about ``index_bytes``, which bounds
    memory use regardless of the number of candidates.
    """
    texts = docs.select(*row_key("doc_id", "text"), utf8_bytes().alias("data"))
    items = items.withColumn("item", F.xxhash64("item_id", "data"))
    thresholds = settings.min_match, settings.min_coverage
    pairs = checkpoint(candidate_pairs(texts, items, *thresholds, settings.index_bytes))
    candidates = lookup_join(pairs, items, ["item"])
    n_blocks = F.ceil(F.sum(F.length("data")) / settings.index_bytes).alias("n_blocks")
    with_block_counts = shuffle_join(
        candidates, checkpoint(candidates.groupBy(*ROW_KEY).agg(n_blocks)), ROW_KEY
    )
    blocks = with_block_counts.groupBy(
        *ROW_KEY, F.pmod("item", "n_blocks").alias("block")
    )
    blocks = checkpoint(
        blocks.agg(F.collect_list(F.struct("item_id", "data")).alias("items"))
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_TYPE))

    def match_text(text: bytes, block: list[dict]) -> list[tuple]:
        index = SeedIndex(
            [(item["item_id"], item["data"]) for item in block], *thresholds
        )
        return index.matches([text])[0]

    def match_batch(texts: pa.Array, blocks: pa.Array) -> pa.Array:
        return pa.array(
            list(map(match_text, values(texts), values(blocks))), arrow_type
        )

    matches = F.arrow_udf(match_batch, _MATCHES_TYPE)("data", "items")
    return shuffle_join(texts, blocks, ROW_KEY).select(
        *ROW_KEY, F.explode(matches).alias("match")
    )
