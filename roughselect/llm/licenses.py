"""License detection with MinHash LSH and exact containment, using only built-in Spark functions.

Documents are split into overlapping windows of a few shingles, and templates into smaller chunks.
A template is a candidate for a window if the window and one of its chunks share a MinHash band.
The text around the window is then verified against the full template by exact shingle overlap.

If a template has containment ``c``, any ``floor((1 - c) * n) + 1`` of its ``n`` shingles include
at least one that occurs in the document, so only that many are indexed (prefix filtering). The
window and chunk sharing that shingle have a Jaccard similarity of at least
``1 / (window + piece - 1)``, where ``piece`` is the chunk size. The number of bands is derived from
this lower bound and the configured false negative probability.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.errors import SettingsError
from roughselect.functions.literals import create_literal_df
from roughselect.llm.columns import text_or_empty
from roughselect.llm.license_templates import TEMPLATES
from roughselect.plans.parallelism import spread


@dataclass(frozen=True)
class LshSettings:
    """LSH banding parameters, with window and template chunk (``piece``) sizes in shingles."""

    window: int = 8
    stride: int = 6
    piece: int = 3
    rows_per_band: int = 1
    miss_probability: float = 0.001

    def __post_init__(self) -> None:
        if (
            not 0 < self.stride <= self.window
            or min(self.piece, self.rows_per_band) < 1
        ):
            raise SettingsError(
                "sizes must be positive, and the stride at most the window"
            )
        if not 0 < self.miss_probability < 1:
            raise SettingsError("miss_probability must lie between 0 and 1")

    @property
    def worst_similarity(self) -> float:
        """Lower bound on the Jaccard similarity of a window and a chunk that share a shingle."""
        return 1 / (self.window + self.piece - 1)

    @property
    def n_bands(self) -> int:
        """Minimum number of bands for a false negative rate of at most ``miss_probability``."""
        band_miss_prob = 1 - self.worst_similarity**self.rows_per_band
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_containment: float = 0.8,
    shingle_words: int = 3,
    banding: LshSettings = LshSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``license`` and the highest ``containment`` for each detected license.

    Text is tokenized into lowercase runs of letters and digits. Containment is the fraction of a
    template's distinct shingles that occur in a single passage, which extends between one and
    about three template lengths on either side of the matching window. Templates must have at
    least ``shingle_words`` words; the default fits the shortest common license notice. Only the
    candidate passages are shuffled, and only the caller's templates are broadcast.

    Null texts, empty texts and empty input produce no rows. Rows with the same ID, including null,
    are treated as one document. Other columns are ignored.
    """
    if not 0 < min_containment <= 1 or shingle_words < 1:
        raise SettingsError(
            "min_containment must be in (0, 1], and shingle_words positive"
        )
    templates_df = _shingle_templates(docs.sparkSession, templates, shingle_words)
    band_index = _build_band_index(
        templates_df, min_containment, shingle_words, banding
    )

    tokenized = spread(docs.select("doc_id", "text")).select(
        "doc_id", _tokenize(text_or_empty()).alias("words")
    )
    last_start = F.greatest(F.size("words") - shingle_words, F.lit(0))
    start = F.explode(F.sequence(F.lit(0), last_start, F.lit(banding.stride)))
    starts = [F.col("start") + offset for offset in range(banding.window)]
    bands = _explode_bands(
        tokenized.withColumn("start", start), starts, shingle_words, banding
    )
    candidates = bands.join(F.broadcast(band_index), "band")

    # Align passages to a grid so that repeated hits on the same occurrence can be deduplicated.
    grid_size = F.col("n_words") + banding.window
    passage_start = F.greatest(
        (F.floor(F.col("start") / grid_size) - 1) * grid_size, F.lit(0)
    ).cast("int")
    passage = F.slice("words", passage_start + 1, 3 * grid_size).alias("place")
    passages = candidates.select("doc_id", "template", passage).distinct()

    overlap = F.array_intersect(
        "shingles", _build_shingles(F.col("place"), shingle_words)
    )
    joined = passages.join(F.broadcast(templates_df), "template")
    max_containment = F.max(F.size(overlap) / F.size("shingles")).alias("containment")
    scores = joined.groupBy("doc_id", "license").agg(max_containment)
    return scores.where(F.col("containment") >= min_containment)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: Column, shingle_words: int) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
    )
    return F.transform(
        starts, lambda pos: F.array_join(F.slice(words, pos, shingle_words), " ")
    )


def _shingle_templates(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], shingle_words: int
) -> DataFrame:
    """Return each template's words, distinct ``shingles`` and their first offsets (``starts``)."""
    pairs = [(name, text) for name, texts in templates.items() for text in texts]
    records = [(template_id, *pair) for template_id, pair in enumerate(pairs)]
    df = create_literal_df(spark, records, "template int, license string, text string")
    df = df.withColumn("words", _tokenize(F.col("text"))).withColumn(
        "n_words", F.size("words")
    )
    if short_template := df.where(F.col("n_words") < shingle_words).first():
        raise SettingsError(
            f"the template {short_template.text!r} is shorter than a shingle"
        )
    df = df.withColumn("every", _build_shingles(F.col("words"), shingle_words))
    df = df.withColumn("shingles", F.array_distinct("every"))
    starts = F.transform(
        "shingles", lambda shingle: F.array_position("every", shingle) - 1
    )
    return df.withColumn("starts", starts.cast("array<int>")).drop("text", "every")


def _build_band_index(
    templates_df: DataFrame,
    min_containment: float,
    shingle_words: int,
    banding: LshSettings,
) -> DataFrame:
    """Return the ``band`` hashes of the indexed chunks of each ``template``."""
    last_idx = F.size("starts") - 1
    prefix_end = F.least(
        F.ceil(F.size("starts") * (1 - min_containment)).cast("int"), last_idx
    )
    chunks = templates_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), prefix_end, F.lit(banding.piece)))
    )
    starts = [
        F.get("starts", F.least(F.col("first") + i, last_idx))
        for i in range(banding.piece)
    ]
    bands = _explode_bands(chunks, starts, shingle_words, banding)
    return bands.select("band", "template", "n_words")


def _explode_bands(
    df: DataFrame, starts: Sequence[Column], shingle_words: int, banding: LshSettings
) -> DataFrame:
    """Return one row per MinHash ``band`` of the shingles at offsets ``starts`` in ``words``."""
    hashes = {
        f"shingle_{i}": F.xxhash64(
            *(F.get("words", start + offset) for offset in range(shingle_words))
        )
        for i, start in enumerate(starts)
    }
    seeds = F.sequence(F.lit(0), F.lit(banding.n_bands - 1))
    banded = df.withColumns(hashes).withColumn("seed", F.explode(seeds))
    minhashes = []
    for row in range(banding.rows_per_band):
        permuted = [
            F.xxhash64(name, F.col("seed") + row * banding.n_bands) for name in hashes
        ]
        minhashes.append(F.least(*permuted) if len(permuted) > 1 else permuted[0])
    return banded.withColumn("band", F.xxhash64(*minhashes))
