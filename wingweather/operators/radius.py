"""Radius searches by great-circle distance, implemented as equi-joins on a spatial grid.

The grid is three-dimensional, so the poles and the date line need no special handling.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingweather.functions.distance import (
    CHORD_TOLERANCE,
    EARTH_RADIUS_KM,
    GREAT_CIRCLE_KM,
    Position,
    euclidean_norm_sql,
)
from wingweather.operators.joins import join_aggregated, salted_join
from wingweather.operators.nearest import Points, QueryPoints, nearest_join
from wingweather.sources.scratch import materialize

_AXES = ("_x", "_y", "_z")
_HERE = Position("lat", "lon")
_THERE = Position("other_lat", "other_lon")
# Each level splits a cell into this many subdivisions per axis.
_SPLIT_FACTOR = 4
_MAX_DEPTH = 10


class _Grid:
    """A 3D grid with cells slightly wider than the search sphere, so it overlaps at most eight."""

    def __init__(self, radius_km: float):
        self.chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
        self._side = 2 * (self.chord + CHORD_TOLERANCE)

    def cell(self, level: int = 0) -> str:
        """Return SQL for the id of the cell that contains a row's xyz coordinates."""
        return self._name(
            level,
            (f"{axis} / {self._side}D * {_SPLIT_FACTOR**level}" for axis in _AXES),
        )

    def cells_in_reach(self) -> Column:
        """Explode a row into the top-level cells that its search sphere may intersect."""
        bounds = [
            [f"{axis} / {self._side}D {sign} 0.5D" for sign in "-+"] for axis in _AXES
        ]
        cell_ids = ", ".join(self._name(0, corner) for corner in product(*bounds))
        return F.expr(f"explode(array_distinct(array({cell_ids})))")

    @staticmethod
    def _name(level: int, coordinates: Iterable[str]) -> str:
        indices = ", ".join(f"string(floor({value}))" for value in coordinates)
        return f"concat_ws('/', '{level}', {indices})"


def radius_join(
    left: Points, right: Points, radius_km: float, max_direct_positions: int = 64
) -> DataFrame:
    """Return each pair of ids whose closest positions are within the radius, with `distance_km`.

    Positions are joined directly, unless a left id has more than `max_direct_positions`. For those
    ids, each candidate right position runs a nearest-neighbour search instead, so the cost scales
    with the size of the result.

    Use this when the pairs themselves are needed, and `RadiusNeighbourhoods` to aggregate over them.
    """
    grid, id_cols = _Grid(radius_km), ["id", "other"]
    left_df = _distinct_points_with_xyz(left)
    right_df = _distinct_points_with_xyz(right).selectExpr(
        "id AS other", "lat AS other_lat", "lon AS other_lon", f"{grid.cell()} AS cell"
    )

    def join_directly(df: DataFrame) -> DataFrame:
        candidates = salted_join(
            df.withColumn("cell", grid.cells_in_reach()), right_df, "cell", "id"
        )
        return candidates.withColumn("distance", GREAT_CIRCLE_KM(_HERE, _THERE))

    def join_nearest(df: DataFrame) -> DataFrame:
        candidate_cells = df.select(
            "id", grid.cells_in_reach().alias("cell")
        ).distinct()
        queries = QueryPoints(
            salted_join(candidate_cells, right_df, "cell", "id").drop("cell"),
            id_cols,
            _THERE,
        )
        targets = Points(df.drop(*_AXES), "id", _HERE)
        return nearest_join(queries, targets, GREAT_CIRCLE_KM, same=["id"])

    skewed_ids = left_df.groupBy("id").count().filter(f"count > {max_direct_positions}")
    if skewed_ids.isEmpty():
        pairs = join_directly(left_df)
    else:
        regular_df, skewed_df = (
            left_df.join(skewed_ids, "id", how) for how in ("left_anti", "left_semi")
        )
        pairs = join_directly(regular_df).unionByName(
            join_nearest(materialize(skewed_df)), allowMissingColumns=True
        )
    min_distances = (
        pairs.filter(F.col("distance") <= radius_km)
        .groupBy(id_cols)
        .agg(F.min("distance"))
    )
    return min_distances.toDF(left.id, right.id, "distance_km")


def deduplicate_centres(
    centres: Points, points: Points, radius_km: float, density_threshold: int = 64
) -> Points:
    """Deduplicate centres that have the same points within the radius, keeping the smallest id.

    This avoids a pair explosion on dense clusters in a later `radius_join`. It may miss some
    duplicates, and is a no-op unless more than `density_threshold` centres share a grid cell.
    """
    cell_counts = (
        _distinct_points_with_xyz(centres)
        .groupBy(F.expr(_Grid(radius_km).cell()))
        .count()
    )
    if cell_counts.filter(f"count > {density_threshold}").isEmpty():
        return centres
    parts = RadiusNeighbourhoods(points, radius_km, centres).parts.distinct()
    hashes_sql = ", ".join(f"bit_xor(xxhash64({seed}, part))" for seed in (1, 2))
    digests = parts.groupBy("id").agg(F.expr(f"array({hashes_sql}) AS digest"))
    representative_ids = digests.groupBy("digest").agg(F.min("id").alias(centres.id))
    return centres._replace(
        rows=centres.rows.join(representative_ids, centres.id, "left_semi")
    )


class RadiusNeighbourhoods:
    """The points within a radius of each centre, represented without enumerating pairs.

    In a dense cluster nearly all points are neighbours, so the number of pairs grows
    quadratically. A neighbourhood is therefore stored as disjoint *parts*: grid cells fully
    contained in the search sphere, and individual points only along its boundary. Values are
    aggregated once per part and reused by every neighbourhood that includes that part.

    By default the centres are the points themselves, and each is in its own neighbourhood.
    `parts` has the columns `id` and `part`, and maps each centre to its neighbourhood's parts.
    `members` has the same columns, and maps each point to the parts that contain it.
    """

    def __init__(
        self,
        points: Points,
        radius_km: float,
        centres: Points | None = None,
        cell_capacity: int = 64,
    ):
        grid = _Grid(radius_km)
        points_xyz = materialize(_distinct_points_with_xyz(points))
        centres_xyz = (
            points_xyz if centres is None else _distinct_points_with_xyz(centres)
        )

        part_dfs = []
        frontier = centres_xyz.withColumn("part", grid.cells_in_reach())
        for level in range(_MAX_DEPTH):
            intersecting_cells = materialize(
                _find_intersecting_cells(frontier, points_xyz, grid, level)
            )
            part_dfs.append(intersecting_cells.filter("whole").select("id", "part"))
            boundary_cells = intersecting_cells.filter("NOT whole")
            frontier = boundary_cells.drop("whole", "size")
            if boundary_cells.filter(f"size > {cell_capacity}").isEmpty():
                break

        point_part_sql = "concat('point/', id)"
        candidates = points_xyz.selectExpr(
            grid.cell(level), point_part_sql, *_HERE
        ).toDF("part", "one", *_THERE)
        is_within_radius = GREAT_CIRCLE_KM(_HERE, _THERE) <= radius_km
        boundary_points = salted_join(frontier, candidates, "part", "id").filter(
            is_within_radius
        )
        part_dfs.append(materialize(boundary_points.selectExpr("id", "one AS part")))

        containing_parts_sql = ", ".join(
            [point_part_sql, *map(grid.cell, range(level + 1))]
        )
        memberships = points_xyz.selectExpr(
            "id", f"explode(array({containing_parts_sql})) AS part"
        )
        self.parts = reduce(DataFrame.unionByName, part_dfs)
        self.members = memberships.join(self.parts, "part", "left_semi")

    def aggregate(
        self, values: DataFrame, agg_func: Callable[[str], Column]
    ) -> DataFrame:
        """Aggregate `value` over each neighbourhood with `sum`, `min` or `max`.

        The input and output both have the columns `id` and `value`. A sum counts an id once for
        each of its positions.
        """
        agg_expr = agg_func("value").alias("value")
        per_part = self.members.join(values, "id").groupBy("part").agg(agg_expr)
        return join_aggregated(self.parts, per_part, "part").groupBy("id").agg(agg_expr)

    def edges(self, among: DataFrame | None = None) -> DataFrame:
        """Return a sparse edge list with the same connected components as all neighbour pairs.

        If `among`, a DataFrame of `id`, is given, only those points are included.
        """
        parts, members = self.parts, self.members
        if among is not None:
            parts, members = (
                df.join(among, "id", "left_semi") for df in (parts, members)
            )
            members = members.join(parts, "part", "left_semi")
        leaders = members.groupBy("part").agg(F.min("id").alias("leader"))
        return join_aggregated(parts.unionByName(members), leaders, "part").select(
            "id", "leader"
        )


def _distinct_points_with_xyz(points: Points) -> DataFrame:
    """Return the distinct `id`, `lat` and `lon` of the points, with Cartesian coordinates."""
    distinct_points = (
        points.rows.select(points.id, *points.position).toDF("id", *_HERE).distinct()
    )
    axes = zip(GREAT_CIRCLE_KM.axes(_HERE), _AXES)
    return distinct_points.selectExpr(
        "*", *(f"{axis} AS {name}" for axis, name in axes)
    )


def _find_intersecting_cells(
    frontier: DataFrame, points_xyz: DataFrame, grid: _Grid, level: int
) -> DataFrame:
    """Return the cells at `level` that each search sphere intersects.

    `size` is the cell's point count, and `whole` is true if the sphere contains all its points.
    """
    bound_exprs = [
        f"{agg}({axis}) AS {agg}{axis}" for axis in _AXES for agg in ("min", "max")
    ]
    bounding_boxes = points_xyz.groupBy(
        F.expr(f"{grid.cell(max(level - 1, 0))} AS part"),
        F.expr(f"{grid.cell(level)} AS child"),
    ).agg(*map(F.expr, ["count(*) AS size", *bound_exprs]))
    min_distance = euclidean_norm_sql(
        [f"greatest(min{a} - {a}, {a} - max{a}, 0D)" for a in _AXES]
    )
    max_distance = euclidean_norm_sql(
        [f"greatest({a} - min{a}, max{a} - {a})" for a in _AXES]
    )
    is_contained = f"{max_distance} <= {grid.chord - CHORD_TOLERANCE}D AS whole"
    return (
        join_aggregated(frontier, bounding_boxes, "part")
        .filter(f"{min_distance} <= {grid.chord + CHORD_TOLERANCE}D")
        .selectExpr(*points_xyz.columns, "child AS part", "size", is_contained)
    )
