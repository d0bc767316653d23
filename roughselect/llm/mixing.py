"""Mix sources to target weights using Efraimidis-Spirakis sampling within word budgets.

Each source first contributes as many full epochs as fit within its target. To fill the remainder,
each document gets a sampling key: an exponential variate divided by its quality weight. Documents
are sorted by key within their source and selected while their cumulative size fits the budget.
This is weighted sampling without replacement, and it reduces to one cutoff key per source, so the
text column is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roughselect.errors import SettingsError
from roughselect.functions.literals import create_literal_df
from roughselect.llm.columns import shuffle_join, text_or_empty
from roughselect.plans.bounds import collect_settings
from roughselect.plans.parallelism import spread
from roughselect.plans.reuse import checkpoint

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_QUOTA_SCHEMA = (
    "origin string, source_size long, target double, epochs long, remainder double"
)
_UNIFORM_BITS = 52


def words() -> Column:
    """Split the ``text`` column on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(F.split(text_or_empty(), r"[\x20\x09-\x0D]"), "")


def lexical_richness() -> Column:
    """Return a model-free quality weight in (0, 1] that is largely independent of text length.

    The weight is Herdan's C, log(distinct words) / log(total words), raised to the fourth power.
    """
    return F.pow(
        F.log(F.size(F.array_distinct(words())) + 2) / F.log(F.size(words()) + 2), 4
    )


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Split ``budget`` by weight, capping sources at ``max_epochs`` and reallocating the excess."""
    if not all(0 <= weight < float("inf") for weight in weights.values()):
        raise SettingsError("source weights must be finite and not negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        uncapped_target = budget * active_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_epochs) * sizes[source])
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan with the number of copies of each row of ``docs``. Built by ``mix_sources``."""

    docs: DataFrame
    measured: DataFrame
    quotas: DataFrame
    draw: Column

    def allotment(self) -> DataFrame:
        """Return the allocation for each input row.

        The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``
        and ``taken`` (the number of words across all copies).
        """
        df = self._with_copies(self.measured)
        sampled_size = (F.col("copies") * F.col("size")).alias("taken")
        return df.select(
            "doc_id", "source", "size", "source_size", "target", "copies", sampled_size
        )

    def documents(self) -> DataFrame:
        """Return one row per copy, numbered by ``epoch``. Overwrites any existing ``epoch``."""
        df = self.docs.select(
            F.struct("*").alias("row"), _source_join_key(), self.draw.alias("draw")
        )
        epoch = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch")
        exploded = self._with_copies(df).where("copies > 0").select("row", epoch)
        return exploded.select(
            F.inline(F.array(F.col("row").withField("epoch", F.col("epoch"))))
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        extra_copy = F.when(F.col("draw") <= F.col("cutoff"), 1).otherwise(0)
        joined = df.join(F.broadcast(self.quotas), "origin")
        return joined.withColumn("copies", F.col("epochs") + extra_copy)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 42,
    max_sources: int = 100_000,
) -> MixPlan:
    """Plan a mix by ``source``, with a budget of ``budget_share`` times the word count of ``docs``.

    ``weights`` is either a mapping from source to weight, or a callable that builds one from the
    list of all sources, sorted by code point with null last. Sources without a weight are excluded.
    ``quality`` is an expression over ``docs`` and defaults to ``lexical_richness``; documents whose
    quality is null, NaN or non-positive are sampled last. One row per source is collected to the
    driver, and an error is raised if there are more than ``max_sources``.

    Each source's sampled size is within half a document of its target. A null source is treated as
    a regular source, and null text has size 0. Rows with the same ID, text and quality have the
    same sampling key and are included or excluded together. The result depends on the seed but not
    on partitioning. Empty input produces an empty mix.
    """
    if budget_share < 0 or max_epochs < 0:
        raise SettingsError("budget_share and max_epochs must not be negative")
    sampling_key = _sampling_key(
        lexical_richness() if quality is None else quality.cast("double"), seed
    )
    size = F.size(words()).cast("long").alias("size")
    doc_stats = checkpoint(
        spread(docs).select(
            "doc_id", "source", _source_join_key(), size, sampling_key.alias("draw")
        )
    )

    totals = doc_stats.groupBy("origin", "source").agg(F.sum("size"))
    source_rows = sorted(collect_settings(totals, "sources", max_sources))
    sizes = {source: total for _, source, total in source_rows}
    source_weights = weights(list(sizes)) if callable(weights) else weights
    targets = allocate_budget(
        sizes, source_weights, Fraction(budget_share) * sum(sizes.values()), max_epochs
    )
    records = []
    for join_key, source, total in source_rows:
        epochs, remainder = divmod(targets[source], total or 1)
        records.append(
            (join_key, total, float(targets[source]), epochs, float(remainder))
        )
    quotas = create_literal_df(docs.sparkSession, records, _QUOTA_SCHEMA)
    return MixPlan(
        docs,
        doc_stats,
        quotas.join(_compute_cutoffs(doc_stats, quotas), "origin", "left"),
        sampling_key,
    )


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key that sorts null sources last."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("origin")


def _sampling_key(quality: Column, seed: int) -> Column:
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _UNIFORM_BITS
    )
    exponential = -F.log((bits + 0.5) / float(1 << _UNIFORM_BITS))
    key = F.try_divide(
        exponential, F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(0.0))
    )
    return F.struct(
        F.coalesce(key, F.lit(float("inf"))).alias("key"), bits.alias("tiebreak")
    )


def _compute_cutoffs(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the largest sampling key included in each source's partial epoch.

    The cumulative sum is computed in two stages so that it scales to sources of any size. Rows are
    range-partitioned and the partition totals are accumulated first. A row-level sum is then
    needed only in the boundary partition, where the budget runs out.
    """
    repartitioned = doc_stats.select("origin", "draw", "size").repartitionByRange(
        "origin", "draw"
    )
    with_partition_id = checkpoint(
        repartitioned.withColumn("slice", F.spark_partition_id())
    )
    partitions = with_partition_id.groupBy("origin", "slice").agg(
        F.sum("size").alias("total"), F.max("draw").alias("draw")
    )
    running_total = F.sum("total").over(Window.partitionBy("origin").orderBy("slice"))
    remaining_budget = (F.col("remainder") - running_total + F.col("total")).alias(
        "room"
    )
    partitions = checkpoint(
        partitions.join(F.broadcast(quotas), "origin").select(
            *partitions.columns, remaining_budget
        )
    )

    full_partitions = partitions.where("room > total").select("origin", "draw")
    boundary = partitions.where("room > 0 AND room <= total").select(
        "origin", "slice", "room"
    )
    window = Window.partitionBy("origin", "slice").orderBy("draw")
    midpoint = F.sum("size").over(window) - F.col("size") / 2
    boundary_rows = shuffle_join(
        with_partition_id, boundary, ["origin", "slice"]
    ).withColumn("midpoint", midpoint)
    selected = full_partitions.union(
        boundary_rows.where("midpoint < room").select("origin", "draw")
    )
    return checkpoint(selected.groupBy("origin").agg(F.max("draw").alias("cutoff")))
