"""Exact nearest-neighbour join with no distance limit and no cross join.

Targets are indexed in a hierarchical grid. Each cell stores its bounding box and a few *witnesses*
(representative targets inside it). Each probe (query point) descends the grid with one equi-join
per level. At each level the witnesses give an upper bound on the neighbour distance, and cells
whose bounding box lies beyond it are pruned. Only targets in the remaining leaf cells are compared.

The grid depth adapts to the densest cluster of targets, so each probe joins to a few hundred rows
per level, whether it lies inside that cluster or far away from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingweather.functions.distance import Metric, Position
from wingweather.operators.joins import join_aggregated, repartition_for_fanout
from wingweather.operators.ranking import top_per_group

# Bits per axis in the cell id at each level, from the whole plane (0) to cells of about 20 cm.
_GRID_LEVELS = (0, 4, 7, 10, 13, 16, 19, 22, 25, 28)
# Up to this level the grid has at most 4 ** 7 cells regardless of the data, so it can be broadcast.
_BROADCAST_LEVEL = 7
# Spark orders NaN above every other number, infinity included.
_UNBOUNDED = "double('NaN')"
# Floating-point tolerance: trigonometric results can differ in the last digit between machines.
_ROUNDING_FACTOR = 1 + 1e-9


class QueryPoints(NamedTuple):
    """The probe side of the join. Rows must be distinct; those with equal `keys` share one result."""

    rows: DataFrame
    keys: Sequence[str]
    position: Position


class Points(NamedTuple):
    """Positions labelled by `id`. The relationship between ids and positions is many-to-many."""

    rows: DataFrame
    id: str
    position: Position


class RangeOverlap(NamedTuple):
    """Join condition requiring the probe and target ranges to overlap, bounds inclusive."""

    probe_low: str
    probe_high: str
    target_low: str
    target_high: str

    def with_range(self, low: str, high: str) -> str:
        return f"{self.probe_low} <= {high} AND {self.probe_high} >= {low}"


class ApproximationTolerance(NamedTuple):
    """Allows a match beyond `exact_within` to be up to `factor` times the true nearest distance.

    Applies only to probes that satisfy the SQL `condition`.
    """

    factor: float
    exact_within: float = 0.0
    condition: str = "true"


def nearest_join(
    probes: QueryPoints,
    targets: Points,
    metric: Metric,
    *,
    count: int = 1,
    same: Sequence[str] = (),
    allowed: RangeOverlap | None = None,
    slack: ApproximationTolerance | None = None,
    cell_capacity: int = 256,
) -> DataFrame:
    """Join each probe group to its `count` nearest target ids, keeping the closest pair per id.

    Returns the columns of both sides, `distance`, and the 1-based rank `rn`. Ties are broken by
    target id, then probe position, then target position, all ascending. Pairs must match on the
    `same` columns and satisfy `allowed`; groups with no such pair are omitted. Positions must not
    be null or NaN.
    """
    search = _GridSearch(probes, targets, metric, count, same, allowed, slack)
    levels = search.levels_needed(cell_capacity)
    frontier = search.start()
    for parent_level, level in pairwise(levels):
        frontier = search.descend(frontier, parent_level, level)
    pairs_df = search.measure(frontier, levels[-1])

    order_by = ["distance", targets.id, *probes.position, *targets.position]
    if count > 1:
        pairs_df = top_per_group(pairs_df, [*probes.keys, targets.id], order_by)
    ranked_df = top_per_group(pairs_df, probes.keys, order_by, count, rank="rn")
    return ranked_df.selectExpr(*pairs_df.columns, "bigint(rn) AS rn")


def neighbour_cell_pairs(
    probes: QueryPoints,
    targets: Points,
    metric: Metric,
    cell_degrees: float,
    cell_capacity: int = 32,
) -> DataFrame:
    """Join each probe to the targets in its own and the eight adjacent cells of a uniform grid.

    All other targets are at least `sure_within` away, provided the metric increases with the
    difference in each coordinate. A cell with more than `cell_capacity` targets is skipped and
    sets `sure_within` to 0. An empty or skipped cell yields a row with null target columns.
    """

    def cell_index_sql(position: Position) -> list[str]:
        return [
            f"floor(least(greatest({axis}, -256D), 256D) / {cell_degrees}D) AS {name}"
            for axis, name in zip(position, ("_row", "_column"))
        ]

    join_keys = ["_row", "_column"]
    indexed_targets = targets.rows.selectExpr(
        "struct(*) AS _target", *cell_index_sql(targets.position)
    )
    cells_df = (
        top_per_group(indexed_targets, join_keys, ["_target"], cell_capacity + 1)
        .groupBy(join_keys)
        .agg(F.collect_list("_target").alias("_targets"))
        .selectExpr(
            *join_keys, "_targets", f"size(_targets) > {cell_capacity} AS _crowded"
        )
    )
    probe_cells_df = probes.rows.selectExpr("*", *cell_index_sql(probes.position))
    for name in join_keys:
        probe_cells_df = probe_cells_df.withColumn(
            name, F.expr(f"explode(sequence({name} - 1, {name} + 1))")
        )

    lat, lon = origin = probes.position
    shifted_positions = Position(f"{lat} + {cell_degrees}D", lon), Position(
        lat, f"{lon} + {cell_degrees}D"
    )
    radius_sql = f"least({', '.join(metric.between(origin, pos) for pos in shifted_positions)}) / {_ROUNDING_FACTOR}D"
    pairs_df = join_aggregated(probe_cells_df, cells_df, join_keys, "left").selectExpr(
        *probes.rows.columns,
        f"if(_crowded, 0D, nanvl({radius_sql}, 0D)) AS sure_within",
        "inline_outer(if(_crowded, NULL, _targets))",
    )
    return pairs_df.selectExpr(
        "*", f"{metric.between(origin, targets.position)} AS distance"
    )


@dataclass(frozen=True)
class _GridSearch:
    """Branch-and-bound grid traversal. The frontier has one row per probe and candidate `_cell`."""

    probes: QueryPoints
    targets: Points
    metric: Metric
    count: int
    same: Sequence[str]
    allowed: RangeOverlap | None
    slack: ApproximationTolerance | None

    def levels_needed(self, cell_capacity: int) -> Sequence[int]:
        """Return the levels up to the first where every cell is within capacity or a single point."""
        position = self.targets.position
        level_cells_sql = ", ".join(
            f"({level}, {_cell(level)})" for level in _GRID_LEVELS[1:-1]
        )
        needs_split = (
            f"count(*) > {cell_capacity} AND (min(_x) < max(_x) OR min(_y) < max(_y))"
        )
        deepest_split = (
            self.targets.rows.selectExpr(*self.same, *_grid_coordinates_sql(position))
            .selectExpr("*", f"inline(array({level_cells_sql})) AS (level, cell)")
            .groupBy(*self.same, "level", "cell")
            .agg(F.expr(f"{needs_split} AS crowded"))
            .filter("crowded")
            .orderBy(F.desc("level"))
            .first()
        )
        return _GRID_LEVELS[
            : _GRID_LEVELS.index(deepest_split.level if deepest_split else 0) + 2
        ]

    def start(self) -> DataFrame:
        """Build the initial frontier: every probe in the root cell, with no distance bound.

        After this repartition, a probe's rows stay in one partition while the cells are broadcast.
        """
        probes_df, _, position = self.probes
        indexed_df = probes_df.selectExpr(
            "*", "xxhash64(*) AS _probe", *_grid_coordinates_sql(position)
        )
        frontier = indexed_df.selectExpr(
            "*", f"{_cell(0)} AS _cell", f"{_UNBOUNDED} AS _at_most"
        )
        return repartition_for_fanout(frontier, "_probe")

    def descend(self, frontier: DataFrame, parent_level: int, level: int) -> DataFrame:
        """Expand each cell into the child cells that may contain one of the probe's neighbours."""
        cells_df = self._cells(parent_level, level)
        join_keys = [*self.same, "_cell"]
        if level <= _BROADCAST_LEVEL and not self.same:
            children_df = frontier.join(F.broadcast(cells_df), join_keys)
        else:
            children_df = join_aggregated(frontier, cells_df, join_keys)
        if self.allowed:
            children_df = children_df.filter(self.allowed.with_range("_low", "_high"))

        position = self.probes.position
        probe_cols = ["_probe", *self.probes.rows.columns]
        axis_indices = range(len(self.metric.axes(position)))
        bbox_cols = [f"_min{index}" for index in axis_indices], [
            f"_max{index}" for index in axis_indices
        ]
        witness_cols = [f"_witness{index}" for index in range(self.count)]
        distances_df = children_df.selectExpr(
            *probe_cols,
            "_child AS _cell",
            "_at_most AS _so_far",
            f"{self.metric.to_box(position, *bbox_cols)} AS _at_least",
            *(f"{self._to_witness(name)} AS {name}" for name in witness_cols),
        ).filter("_at_least <= _so_far")

        probe_window = f"PARTITION BY {', '.join(probe_cols)}"
        min_distances = ", ".join(
            f"min({name}) OVER ({probe_window})" for name in witness_cols
        )
        upper_bound = f"least(_so_far, greatest(0D, {min_distances}) * {_ROUNDING_FACTOR}D) AS _at_most"
        candidates_df = distances_df.selectExpr("*", upper_bound).filter(
            "_at_least <= _at_most"
        )
        if self.slack:
            # Prune cells that offer only a marginal improvement, unless they hold a best witness.
            factor, exact_within, condition = self.slack
            prune_threshold = f"greatest(_at_most / {factor}D, {exact_within}D)"
            should_search = f"NOT ({condition}) OR _at_least <= {prune_threshold}"
            candidates_df = candidates_df.filter(
                " OR ".join(
                    [should_search, *(f"{w} <= _at_most" for w in witness_cols)]
                )
            )
        return candidates_df.selectExpr(*probe_cols, "_cell", "_at_most")

    def measure(self, frontier: DataFrame, level: int) -> DataFrame:
        """Join the frontier to its cells' targets and keep pairs within the probe's distance bound."""
        targets_df, target_id, position = self.targets
        # Ties are broken by id, so among otherwise identical targets only the lowest ids can match.
        dedup_keys = [*self.same, *position, *self._target_range()]
        if self.count > 1:
            targets_df = targets_df.dropDuplicates([*dedup_keys, target_id])
        candidates_df = (
            top_per_group(targets_df, dedup_keys, [target_id], self.count)
            .selectExpr("*", *_grid_coordinates_sql(position))
            .selectExpr(*targets_df.columns, f"{_cell(level)} AS _cell")
        )
        pairs_df = frontier.join(candidates_df, [*self.same, "_cell"])
        if self.allowed:
            pairs_df = pairs_df.filter(self.allowed.with_range(*self._target_range()))
        distance_sql = (
            f"{self.metric.between(self.probes.position, position)} AS distance"
        )
        within_bound_df = pairs_df.selectExpr("*", distance_sql).filter(
            "distance <= _at_most"
        )
        return within_bound_df.drop("_probe", "_cell", "_at_most")

    def _cells(self, parent_level: int, level: int) -> DataFrame:
        """Return the bounding box and witnesses of each non-empty cell at `level`, keyed by parent.

        Ids are hashed into `count` buckets with one witness each, so a cell's witnesses have
        distinct ids. The target with the widest range is preferred. The ranking is the same at
        every level, so a cell's witness is also the witness of one of its children.
        """
        targets_df, target_id, position = self.targets
        lat, lon = position
        witness_fields = f"xxhash64({lat}, {lon}), {lat} AS lat, {lon} AS lon"
        aggregates = [
            f"{agg_name}({axis}) AS _{agg_name}{index}"
            for index, axis in enumerate(self.metric.axes(position))
            for agg_name in ("min", "max")
        ]
        if self.allowed:
            low, high = self._target_range()
            witness_fields = (
                f"{high} - {low}, {witness_fields}, {low} AS low, {high} AS high"
            )
            aggregates += [f"min({low}) AS _low", f"max({high}) AS _high"]
        bucket_sql = f"pmod(xxhash64({target_id}), {self.count})"
        aggregates += [
            f"max(struct({witness_fields})) FILTER (WHERE {bucket_sql} = {index}) AS _witness{index}"
            for index in range(self.count)
        ]
        cell_ids = f"{_cell(parent_level)} AS _cell", f"{_cell(level)} AS _child"
        grouped = targets_df.selectExpr("*", *_grid_coordinates_sql(position)).groupBy(
            *self.same, *map(F.expr, cell_ids)
        )
        return grouped.agg(*map(F.expr, aggregates))

    def _to_witness(self, witness_col: str) -> str:
        distance_sql = self.metric.between(
            self.probes.position, Position(f"{witness_col}.lat", f"{witness_col}.lon")
        )
        is_eligible = f"{witness_col} IS NOT NULL"
        if self.allowed:
            is_eligible = self.allowed.with_range(
                f"{witness_col}.low", f"{witness_col}.high"
            )
        return f"if({is_eligible}, {distance_sql}, {_UNBOUNDED})"

    def _target_range(self) -> tuple[str, ...]:
        return (
            (self.allowed.target_low, self.allowed.target_high) if self.allowed else ()
        )


def _grid_coordinates_sql(position: Position) -> list[str]:
    """Return SQL for `_y` and `_x` in the finest grid, clamping values to its 512-degree extent."""
    cells_per_degree = 2 ** _GRID_LEVELS[-1] // 512
    return [
        f"floor((least(greatest({degrees}, -256D), 255D) + 256D) * {cells_per_degree}) AS {name}"
        for degrees, name in zip(position, ("_y", "_x"))
    ]


def _cell(level: int) -> str:
    """Return SQL for the id of the cell at `level` that contains (`_y`, `_x`)."""
    shift_bits = _GRID_LEVELS[-1] - level
    return f"shiftleft(shiftright(_y, {shift_bits}), 32) + shiftright(_x, {shift_bits})"
