"""Expanding-window backtest: fit on all earlier periods, then test on the next one.

Refits are identified by a column and processed together rather than in a driver loop. One pass
computes the bins for all refits, a second encodes and aggregates the rows for each, and the
reduct searches share their Spark jobs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughselect.functions.binning import MISSING_CODE, bin_codes, bin_codes_by_row
from roughselect.functions.literals import nested_literal, create_literal_df
from roughselect.operators.bins import Bins, EqualWidthBins, feature_ranges
from roughselect.operators.blocks import DEFAULT_SEED
from roughselect.operators.decision_table import DecisionTable
from roughselect.operators.encoding import DEFAULT_BUCKETS, Encoding
from roughselect.operators.ensemble import mark_picked_reducts
from roughselect.operators.measures import weighted_count_if
from roughselect.operators.records import Layout, filter_labelled
from roughselect.operators.search import find_reducts_per_group
from roughselect.plans.bounds import collect_settings
from roughselect.plans.parallelism import spread, estimate_num_tasks
from roughselect.plans.reuse import checkpoint

_PARTITION_KEYS_PER_TASK = 16
_MODELS_SCHEMA = "period date, selection array<int>, edges array<array<double>>"


@dataclass(frozen=True)
class Backtest:
    """The model fitted before each test ``period``, and its metrics on that period.

    ``models`` has the ``selection`` and each numeric feature's ``edges``. ``outcomes`` has the
    selection, its training score ``train_pos`` and the period's ``n_rows``. Of those rows,
    ``n_covered`` match a training class with a single label, and ``n_correct`` also have that label.
    """

    models: DataFrame
    outcomes: DataFrame


def backtest(
    records: DataFrame,
    layout: Layout,
    n_buckets: int = DEFAULT_BUCKETS,
    seed: int = DEFAULT_SEED,
) -> Backtest:
    """Backtest every ``period`` (a date column) except the first.

    Records with a null period or label are ignored. Each refit selects one reduct of the full
    feature set. Later periods never affect earlier results.
    """
    records = filter_labelled(records).where(F.isnotnull("period"))
    bins = _fit_expanding_window_bins(records, layout.n_numeric, n_buckets)
    periods = [day.isoformat() for day in bins]
    edges = [fitted.edges for fitted in bins.values()]
    table = _build_refit_table(records, layout, periods, edges)

    reducts_df = find_reducts_per_group(table.where(F.col("trains")), ["refit"])
    single_block_cols = {"seed": F.lit(seed), "iteration": F.lit(0), "block": F.lit(0)}
    picked_df = mark_picked_reducts(
        reducts_df.withColumns(single_block_cols), by=["refit"]
    ).where("picked")
    selections = [
        subset for _, subset in sorted(picked_df.select("refit", "subset").collect())
    ]

    period = nested_literal(periods, "array<date>")[F.col("refit")].alias("period")
    outcomes_df = _compute_outcomes(table, selections).select(period, "*").drop("refit")
    return Backtest(
        create_literal_df(table.spark, zip(periods, selections, edges), _MODELS_SCHEMA),
        outcomes_df,
    )


def _fit_expanding_window_bins(
    records: DataFrame, n_numeric: int, n_buckets: int
) -> dict[date, Bins]:
    """Fit bins for each period after the first from the running min and max of earlier periods."""
    # Request at least one feature so the periods are listed even without numeric features.
    ranges_df = feature_ranges(records, max(n_numeric, 1), by=["period"])
    ranges_by_period = defaultdict(list)
    for row in collect_settings(ranges_df, "ranges of features by period"):
        ranges_by_period[row.period].append(row)
    running_ranges: list[tuple[float, float] | None] = [None] * n_numeric
    bins = {}
    for index, period in enumerate(sorted(ranges_by_period)):
        if index:
            bins[period] = EqualWidthBins(running_ranges, n_buckets).explicit()
        for row in ranges_by_period[period]:
            if row.n_finite:
                lo, hi = running_ranges[row.feature] or (row.lo, row.hi)
                running_ranges[row.feature] = (min(lo, row.lo), max(hi, row.hi))
    return bins


def _build_refit_table(
    records: DataFrame,
    layout: Layout,
    periods: Sequence[str],
    edges: Sequence[Sequence],
) -> DecisionTable:
    """Build weighted rows per ``refit`` using its own bins; ``trains`` flags the training rows."""
    # Categorical codes are only compared for equality, so sharing one dictionary across all
    # periods causes no data leakage.
    cat_encoding = Encoding.fit(records, Layout(0, layout.n_categorical))
    cat_table = cat_encoding.decision_table(
        spread(records).withColumn("numbers", F.col("reals"))
    )
    encoded_df = cat_table.rows.select("period", "numbers", "features", "label")
    n_exploded_rows = sum(
        n_rows * sum(period.isoformat() <= test_period for test_period in periods)
        for period, n_rows in records.groupBy("period").count().collect()
    )
    # Rows with equal codes under the latest bins usually match under earlier bins too, so
    # co-locate them to be aggregated within one task.
    latest_codes = F.concat(
        bin_codes("numbers", edges[-1] if edges else []), "features"
    )
    n_tasks = estimate_num_tasks(encoded_df, n_exploded_rows)
    partition_key = F.pmod(
        F.hash(F.spark_partition_id(), latest_codes),
        F.lit(n_tasks * _PARTITION_KEYS_PER_TASK),
    )
    refits = F.posexplode(nested_literal(periods, "array<date>")).alias(
        "refit", "tested"
    )
    refit_edges = nested_literal(edges, "array<array<array<double>>>")[F.col("refit")]
    features = F.concat(
        bin_codes_by_row("numbers", refit_edges, layout.n_numeric), "features"
    )
    is_training = (F.col("period") < F.col("tested")).alias("trains")
    exploded_df = (
        encoded_df.withColumn("home", partition_key)
        .repartition(n_tasks, "home")
        .select("*", refits)
        .where("period <= tested")
        .select("home", "refit", is_training, features.alias("features"), "label")
    )
    max_code = max(
        (len(feature_edges) for bins in edges for feature_edges in bins), default=0
    )
    code_ranges = [(MISSING_CODE, max_code)] * layout.n_numeric + list(
        cat_table.code_ranges
    )
    table = DecisionTable.of(exploded_df, layout.n_features, code_ranges).packed()
    aggregated = table.classes(
        [table.all_features], ["home", "refit", "trains", "label"]
    )
    weighted_df = aggregated.rows.withColumn(
        "features", F.array(*aggregated.codes)
    ).drop("home", *aggregated.key)
    return table.with_rows(checkpoint(weighted_df))


def _compute_outcomes(
    table: DecisionTable, selections: Sequence[Sequence[int]]
) -> DataFrame:
    selection = nested_literal(selections, "array<array<int>>")[F.col("refit")]
    keyed = table.keyed([table.all_features])
    masks = nested_literal(
        [keyed.masks(0, features) for features in selections], "array<array<bigint>>"
    )
    df = keyed.rows.withColumn("masks", masks[F.col("refit")])
    df = df.withColumns(dict(zip(keyed.codes, keyed.masked_codes("masks"))))
    df = df.repartition(estimate_num_tasks(df, table.size), "refit", *keyed.codes)
    label_counts_df = df.groupBy("refit", *keyed.codes, "label").agg(
        weighted_count_if(F.col("trains")).alias("n_old"),
        weighted_count_if(~F.col("trains")).alias("n_new"),
    )
    seen_in_training = F.col("n_old") > 0
    is_pure = (F.count_if(seen_in_training) == 1).cast("int")
    metrics = {
        "train_pos": is_pure * F.sum("n_old"),
        "n_rows": F.sum("n_new"),
        "n_covered": is_pure * F.sum("n_new"),
        "n_correct": is_pure * weighted_count_if(seen_in_training, "n_new"),
    }
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    classes_df = label_counts_df.groupBy("refit", *keyed.codes).agg(*agg_exprs)
    totals_df = classes_df.groupBy("refit").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    return totals_df.select("refit", selection.alias("selection"), *metrics)
