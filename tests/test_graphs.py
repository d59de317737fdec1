"""Test connected components and set cover against sequential reference implementations."""

import random
from collections import Counter

import pytest

from tests.builders import row_multiset, make_df
from tests.one_by_one import reference_components, greedy_set_cover
from wingweather.operators import set_cover
from wingweather.operators.components import connected_components
from wingweather.operators.set_cover import greedy_cover

pytestmark = pytest.mark.usefixtures("spark")


def test_components_match_reference_on_chain_star_and_random_graphs():
    rng = random.Random(1)
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(400, n) for n in range(401, 600)] * 2
    random_edges = [
        (rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(120)
    ]
    edges = chain_edges + star_edges + random_edges + [(950, 950)]
    result = connected_components(
        make_df("id long", [(n,) for n in range(1000)]),
        make_df("a long, b long", edges + [(1, None)]),
    )
    expected = reference_components(range(1000), edges)
    sizes = Counter(expected.values())
    assert row_multiset(result) == row_multiset(
        (vertex, component_id, sizes[component_id])
        for vertex, component_id in expected.items()
    )


def test_components_without_edges():
    result = connected_components(
        make_df("id string", [("x",)]), make_df("a string, b string", [])
    )
    assert row_multiset(result) == row_multiset([("x", "x", 1)])


def test_parallel_cover_with_high_patience_matches_sequential_greedy():
    rng = random.Random(2)
    pairs = {
        (item, (item + rng.randrange(8)) // 2) for item in range(150) for _ in range(3)
    }
    result = greedy_cover(
        make_df("item int, option int", pairs), "item", "option", patience=100
    )
    assert row_multiset(result) == row_multiset(greedy_set_cover(pairs).items())


def test_chain_of_tied_options_converges_quickly_to_near_greedy_cover(monkeypatch):
    calls = []
    original_fn = set_cover._unrivalled_choices
    monkeypatch.setattr(
        set_cover,
        "_unrivalled_choices",
        lambda *args: calls.append(args) or original_fn(*args),
    )
    pairs = [(item, f"{item + step:04}") for item in range(1000) for step in (0, 1)]
    result = row_multiset(
        greedy_cover(make_df("item int, option string", pairs), "item", "option")
    )
    assert result <= row_multiset(pairs) and sorted(item for item, _ in result) == list(
        range(1000)
    )
    assert len({option for _, option in result}) <= 1.1 * len(
        set(greedy_set_cover(pairs).values())
    )
    assert len(calls) <= 30


def test_cover_handles_empty_input():
    assert greedy_cover(make_df("item int, option int", []), "item", "option").isEmpty()
