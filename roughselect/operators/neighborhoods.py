"""Neighborhood rough set dependency on continuous features, without binning.

Two rows are neighbors if they differ by at most a given radius in every feature. A row is certain
(in the positive region) if no neighbor has a different label. One conflicting neighbor is enough to
exclude a row, so neighbor pairs are never enumerated:

1. Duplicate rows are aggregated into weighted points.
2. All points in a grid cell that is one radius wide and has multiple labels are excluded at once.
3. Each remaining point is joined to the few coarser cells within its radius and compared with a
   bounded sample of points (witnesses) from each.
4. Cells with more points than the sample limit are bisected along every axis, and the remaining
   points in range are checked against the subcells. This repeats until no cell exceeds the limit,
   so the result is exact however skewed the data is.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roughselect.errors import SettingsError
from roughselect.functions.numbers import finite_or_null
from roughselect.operators.decision_table import unique_label_or_null
from roughselect.operators.dictionaries import Dictionaries
from roughselect.plans.joins import shuffle_anti_join, lookup_join
from roughselect.plans.reuse import checkpoint

WITNESSES_PER_CELL = 64
MAX_DIMENSIONS = 8

# Search slightly beyond the radius so that floating-point error cannot cause a missed neighbor.
_RADIUS_SAFETY_FACTOR = 1 + 1e-9

# Maps an axis and a coordinate to a cell index. Must be non-decreasing in the coordinate.
Grid = Callable[[int, Column], Column]


def neighborhood_dependency(
    records: DataFrame,
    radii: Sequence[float],
    max_witnesses: int = WITNESSES_PER_CELL,
    max_dimensions: int = MAX_DIMENSIONS,
) -> DataFrame:
    """Compute ``n_rows`` and ``n_certain`` per label over records whose ``reals`` are all finite.

    The number of cells to search grows exponentially with the number of features, so more than
    ``max_dimensions`` features raises a ``SettingsError``.
    """
    if not 1 <= len(radii) <= max_dimensions or min(radii) <= 0:
        raise SettingsError(
            f"give a positive radius for each of 1 to {max_dimensions} features"
        )
    axis_cols = _axis_columns(len(radii))
    coordinates = [
        finite_or_null(F.get("reals", i)).alias(name)
        for i, name in enumerate(axis_cols)
    ]
    label_counts = (
        records.select(*coordinates, "label")
        .dropna()
        .groupBy(*axis_cols, "label")
        .count()
    )
    label_counts = checkpoint(label_counts.withColumnRenamed("count", "n_rows"))
    label_encoder = Dictionaries.fit(label_counts, ["label"])

    # A point with multiple labels gets a null label, which conflicts with every other label.
    points = label_encoder.encode(label_counts, ["label"]).groupBy(*axis_cols)
    points = points.agg(
        unique_label_or_null().alias("label"), F.sum("n_rows").alias("n_rows")
    )
    points = checkpoint(points.withColumn("point_id", F.monotonically_increasing_id()))
    certain_points = _drop_conflicting_points(
        _exclude_mixed_cells(points, radii), points, radii, max_witnesses
    )

    certain_counts = certain_points.groupBy("label").agg(
        F.sum("n_rows").alias("n_certain")
    )
    combined_df = label_counts.selectExpr("label", "n_rows", "0 AS n_certain").union(
        label_encoder.decode(certain_counts, "label").selectExpr(
            "label", "0", "n_certain"
        )
    )
    return combined_df.groupBy("label").agg(
        *(F.sum(name).alias(name) for name in combined_df.columns[1:])
    )


def _exclude_mixed_cells(points: DataFrame, radii: Sequence[float]) -> DataFrame:
    cell_points = _place(points, len(radii), lambda axis, x: F.floor(x / radii[axis]))
    within_radii = _all_of(
        F.col(f"hi{axis}") - F.col(f"lo{axis}") <= r for axis, r in enumerate(radii)
    )
    mixed_cells = (
        _compute_bounding_boxes(cell_points, len(radii))
        .where(F.col("cell_label").isNull() & within_radii)
        .select("cell")
    )
    single_label_points = cell_points.where(F.col("label").isNotNull())
    return checkpoint(
        lookup_join(single_label_points, mixed_cells, ["cell"], "left_anti").drop(
            "cell"
        )
    )


def _drop_conflicting_points(
    candidates: DataFrame, points: DataFrame, radii: Sequence[float], max_witnesses: int
) -> DataFrame:
    """Return the ``candidates`` that have no neighbor with a different label in ``points``."""
    n_axes = len(radii)

    def coarse_grid(axis: int, x: Column) -> Column:
        return F.floor(x / (2 * radii[axis]))

    cell_points = _place(points, n_axes, coarse_grid)
    query_points = candidates
    grid = coarse_grid
    conflict_dfs = []
    while True:
        sample = _sample_witnesses(cell_points, n_axes, max_witnesses)
        is_conflict = _conflicts_within_radii(radii, "w", "w")
        conflicts = lookup_join(
            _explode_neighbor_cells(query_points, radii, grid),
            sample,
            ["cell"],
            "left_semi",
            is_conflict,
        )
        conflict_dfs.append(checkpoint(conflicts.select("point_id").distinct()))

        dense_cells = checkpoint(
            _compute_bounding_boxes(cell_points, n_axes).where(
                F.col("n_points") > max_witnesses
            )
        )
        if dense_cells.isEmpty():
            break
        neighbor_cells = _explode_neighbor_cells(
            shuffle_anti_join(query_points, conflict_dfs[-1], "point_id"), radii, grid
        )
        is_conflict = _conflicts_within_radii(radii, "lo", "hi")
        query_points = checkpoint(
            lookup_join(neighbor_cells, dense_cells, ["cell"], "inner", is_conflict)
        )
        if query_points.isEmpty():
            break
        points_to_split = lookup_join(
            cell_points, query_points.select(*dense_cells.columns).distinct(), ["cell"]
        )
        cell_points = checkpoint(_place(points_to_split, n_axes, _bisect_cell))
        grid = _bisect_cell
    return shuffle_anti_join(
        candidates, reduce(DataFrame.union, conflict_dfs), "point_id"
    )


def _bisect_cell(axis: int, x: Column) -> Column:
    """Return which half (0 or 1) of the cell's box holds ``x``. Neither is empty if ``lo < hi``."""
    lo, hi = F.col(f"lo{axis}"), F.col(f"hi{axis}")
    midpoint = lo / 2 + hi / 2
    return (x > F.when(midpoint < hi, midpoint).otherwise(lo)).cast("long")


def _with_cell_id(points: DataFrame, indices: Sequence[Column | str]) -> DataFrame:
    """Hash the grid indices into a ``cell`` ID and drop the parent cell's bounding box columns.

    Cells whose hashes collide act as one larger cell, which does not affect correctness.
    """
    parent_cols = ["cell"] if "cell" in points.columns else []
    cell = F.xxhash64(*parent_cols, *indices).alias("cell")
    return points.select(
        "point_id", "label", "n_rows", *_axis_columns(len(indices)), cell
    )


def _axis_columns(n_axes: int) -> list[str]:
    return [f"x{axis}" for axis in range(n_axes)]


def _place(points: DataFrame, n_axes: int, grid: Grid) -> DataFrame:
    """Assign each point to the grid ``cell`` that contains it."""
    return _with_cell_id(
        points, [grid(axis, F.col(f"x{axis}")) for axis in range(n_axes)]
    )


def _explode_neighbor_cells(
    points: DataFrame, radii: Sequence[float], grid: Grid
) -> DataFrame:
    """Explode each point into one row per ``cell`` that could contain a neighbor."""
    indices = [f"index{axis}" for axis in range(len(radii))]
    for axis, radius in enumerate(radii):
        x = F.col(f"x{axis}")
        search_radius = radius * _RADIUS_SAFETY_FACTOR
        index_range = F.sequence(
            grid(axis, x - search_radius), grid(axis, x + search_radius)
        )
        points = points.withColumn(indices[axis], F.explode(index_range))
    return _with_cell_id(points, indices)


def _compute_bounding_boxes(cell_points: DataFrame, n_axes: int) -> DataFrame:
    """Compute each cell's point count, bounding box and label (null if its labels are mixed)."""
    return cell_points.groupBy("cell").agg(
        F.count("*").alias("n_points"),
        unique_label_or_null().alias("cell_label"),
        *(F.min(f"x{axis}").alias(f"lo{axis}") for axis in range(n_axes)),
        *(F.max(f"x{axis}").alias(f"hi{axis}") for axis in range(n_axes)),
    )


def _sample_witnesses(cell_points: DataFrame, n_axes: int, limit: int) -> DataFrame:
    """Sample up to ``limit`` points per cell by hash. Spark applies the limit before shuffling."""
    window = Window.partitionBy("cell").orderBy(F.xxhash64("point_id"), "point_id")
    sample = cell_points.withColumn("draw", F.row_number().over(window)).where(
        f"draw <= {limit}"
    )
    coordinates = [F.col(f"x{axis}").alias(f"w{axis}") for axis in range(n_axes)]
    return sample.select("cell", F.col("label").alias("cell_label"), *coordinates)


def _conflicts_within_radii(
    radii: Sequence[float], lo_prefix: str, hi_prefix: str
) -> Column:
    """Build the join condition: a box or witness has a different label and is within the radii."""
    within_radii = _all_of(
        (F.col(f"{lo_prefix}{axis}") - F.col(f"x{axis}") <= radius)
        & (F.col(f"x{axis}") - F.col(f"{hi_prefix}{axis}") <= radius)
        for axis, radius in enumerate(radii)
    )
    return ~F.col("cell_label").eqNullSafe(F.col("label")) & within_radii


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)
