"""Test the spatial operators against brute-force pairwise distances on edge-case points."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import row_multiset, make_df
from tests.one_by_one import reference_components
from wingweather.functions.distance import GREAT_CIRCLE_KM, LINK_DISTANCE, Position
from wingweather.operators.nearest import (
    RangeOverlap,
    Points,
    QueryPoints,
    ApproximationTolerance,
    nearest_join,
)
from wingweather.operators.radius import (
    RadiusNeighbourhoods,
    radius_join,
    deduplicate_centres,
)

pytestmark = pytest.mark.usefixtures("spark")

HERE = Position("lat", "lon")
THERE = Position("t_lat", "t_lon")


def link_distance(a, b):
    lat, lon, t_lat, t_lon = map(math.radians, (*a, *b))
    return math.hypot(69.1 * (lat - t_lat), 69.1 * (t_lon - lon) * math.cos(lat / 57.3))


def ground_distance(a, b):
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(1, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def make_edge_case_points(seed, count, id_limit):
    """Generate uniform, clustered, polar, antimeridian, coincident and out-of-range points."""
    rng = random.Random(seed)
    samplers = [
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
        lambda: (rng.gauss(48, 0.001), rng.gauss(11, 0.001)),
        lambda: (rng.gauss(48, 0.2), rng.gauss(11, 0.2)),
        lambda: (rng.uniform(89.7, 90), rng.uniform(-180, 180)),
        lambda: (rng.gauss(0, 0.1), rng.choice([-1, 1]) * rng.uniform(179.8, 180)),
        lambda: (5.0, 5.0),
    ]
    points = [(rng.randrange(id_limit), *rng.choice(samplers)()) for _ in range(count)]
    return sorted({*points, (id_limit, 20.0 + seed, 900.0)})


def brute_force_knn(
    queries, targets, distance_fn, count=1, predicate=lambda query, target: True
):
    min_distances = defaultdict(dict)
    for query in queries:
        for target in filter(lambda target: predicate(query, target), targets):
            current_min = min_distances[query[0]].get(target[0], math.inf)
            min_distances[query[0]][target[0]] = min(
                current_min, distance_fn(query[1:3], target[1:3])
            )
    return {
        (key, rank + 1, target): dist
        for key, distances in min_distances.items()
        for rank, (dist, target) in enumerate(
            sorted((v, k) for k, v in distances.items())[:count]
        )
    }


def make_query_points(rows, extra_schema=""):
    return QueryPoints(
        make_df(f"key long, lat double, lon double{extra_schema}", rows), ["key"], HERE
    )


def make_target_points(rows, extra_schema=""):
    return Points(
        make_df(f"target long, t_lat double, t_lon double{extra_schema}", rows),
        "target",
        THERE,
    )


def found(result_df):
    return {(row.key, row.rn, row.target): row.distance for row in result_df.collect()}


@pytest.mark.parametrize("count", [1, 3])
@pytest.mark.parametrize(
    "metric, distance",
    [(LINK_DISTANCE, link_distance), (GREAT_CIRCLE_KM, ground_distance)],
)
def test_nearest_join_matches_brute_force_in_multilevel_grid(metric, distance, count):
    queries = make_edge_case_points(1, 200, 150)
    targets = make_edge_case_points(2, 600, 400)
    result_df = nearest_join(
        make_query_points(queries),
        make_target_points(targets * 2),
        metric,
        count=count,
        cell_capacity=32,
    )
    assert found(result_df) == pytest.approx(
        brute_force_knn(queries, targets, distance, count), abs=1e-7
    )


def test_nearest_join_skips_targets_whose_range_does_not_overlap():
    rng = random.Random(3)
    queries = [
        (*point, day := rng.randrange(130), day + 2)
        for point in make_edge_case_points(3, 200, 999)
    ]
    targets = [
        (*point, day := rng.randrange(100), day + rng.randrange(9))
        for point in make_edge_case_points(4, 500, 400)
    ]
    result_df = nearest_join(
        make_query_points(queries, ", first int, last int"),
        make_target_points(targets, ", low int, high int"),
        LINK_DISTANCE,
        allowed=RangeOverlap("first", "last", "low", "high"),
        cell_capacity=32,
    )
    expected = brute_force_knn(
        queries, targets, link_distance, 1, lambda q, t: q[3] <= t[4] and q[4] >= t[3]
    )
    assert len(expected) < len({query[0] for query in queries})
    assert found(result_df) == pytest.approx(expected)


def test_approximate_nearest_join_is_within_tolerance_and_exact_at_short_distances():
    queries = make_edge_case_points(5, 400, 9999)
    targets = make_edge_case_points(6, 900, 9999)
    result_df = nearest_join(
        make_query_points(queries),
        make_target_points(targets),
        LINK_DISTANCE,
        slack=ApproximationTolerance(1.5, 2),
        cell_capacity=32,
    )
    exact = {
        key: dist
        for (key, _, _), dist in brute_force_knn(
            queries, targets, link_distance
        ).items()
    }
    approximate = {key: dist for (key, _, _), dist in found(result_df).items()}
    assert approximate.keys() == exact.keys()
    assert all(
        approximate[key] <= exact[key] * (1.5 if exact[key] > 2 else 1) + 1e-9
        for key in exact
    )


def test_nearest_join_with_few_or_no_targets():
    queries = make_query_points([(1, 0.0, 0.0)])
    equidistant_targets = make_target_points([(2, 0.0, 1.0), (1, 0.0, -1.0)])
    tied_df = nearest_join(queries, equidistant_targets, LINK_DISTANCE, count=3)
    assert row_multiset(tied_df, "rn", "target") == row_multiset([(1, 1), (2, 2)])
    assert nearest_join(queries, make_target_points([]), LINK_DISTANCE).isEmpty()


@pytest.mark.parametrize("few", [3, 1000])
def test_radius_join_matches_brute_force_with_pairwise_and_search_strategies(few):
    left = make_edge_case_points(7, 200, 60)
    right = make_edge_case_points(8, 300, 250)
    all_distances = brute_force_knn(left, right, ground_distance, count=len(right))
    expected = {
        (key, target): km for (key, _, target), km in all_distances.items() if km <= 25
    }
    result_df = radius_join(
        Points(make_query_points(left).rows, "key", HERE),
        make_target_points(right),
        25,
        few,
    )
    assert {
        (key, target): km for key, target, km in result_df.collect()
    } == pytest.approx(expected, abs=1e-7)


def test_deduplicate_centres_keeps_min_id_per_distinct_coverage_set():
    points = make_edge_case_points(10, 200, 150)
    centres = make_edge_case_points(11, 600, 10**4)
    coverage = defaultdict(frozenset)
    for centre in centres:
        coverage[centre[0]] |= {
            p[0] for p in points if ground_distance(centre[1:], p[1:]) <= 25
        }
    required_ids = {
        covered: centre_id
        for centre_id, covered in sorted(coverage.items(), reverse=True)
        if covered
    }.values()
    deduplicated = deduplicate_centres(
        make_target_points(centres),
        Points(make_query_points(points).rows, "key", HERE),
        25,
    )
    retained_ids = {row.target for row in deduplicated.rows.collect()}
    assert retained_ids >= set(required_ids) and len(retained_ids) < 0.7 * len(coverage)


def test_neighbourhoods_match_brute_force_pairs_with_fewer_rows():
    points = [
        (point_id, *point[1:])
        for point_id, point in enumerate(make_edge_case_points(9, 900, 10**6))
    ]
    pairs = [
        (a[0], b[0])
        for a in points
        for b in points
        if ground_distance(a[1:], b[1:]) <= 25
    ]
    points_df = make_df("id long, lat double, lon double", points)
    neighbourhoods = RadiusNeighbourhoods(
        Points(points_df, "id", HERE), 25, cell_capacity=16
    )
    assert neighbourhoods.parts.count() < len(pairs) / 3

    totals = defaultdict(int)
    for a, b in pairs:
        totals[a] += b * b
    assert (
        dict(
            neighbourhoods.aggregate(
                points_df.selectExpr("id", "id * id value"), F.sum
            ).collect()
        )
        == totals
    )

    subset_ids = [point[0] for point in points if point[0] % 7 == 0]
    edges = neighbourhoods.edges(
        among=make_df("id long", [(point_id,) for point_id in subset_ids])
    ).collect()
    subset_pairs = [(a, b) for a, b in pairs if a % 7 == b % 7 == 0]
    assert reference_components(subset_ids, edges) == reference_components(
        subset_ids, subset_pairs
    )
