"""Naive sequential reference implementations for validating the distributed graph algorithms."""

from collections import Counter


def reference_components(vertices, edges):
    """Map each vertex to the smallest vertex in its connected component."""
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {vertex: min(component) for vertex, component in components.items()}


def greedy_set_cover(pairs):
    """Map each item to an option by repeatedly selecting the option covering the most uncovered items."""
    assignments = {}
    while uncovered := [
        (item, option) for item, option in pairs if item not in assignments
    ]:
        gains = Counter(option for _, option in uncovered)
        best = min(gains, key=lambda option: (-gains[option], option))
        assignments.update((item, best) for item, option in uncovered if option == best)
    return assignments
