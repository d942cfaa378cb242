"""Naive reference implementation of connected components."""

from collections.abc import Hashable, Iterable


def components_of(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    components: list[set] = []
    for edge in edges:
        overlapping = [
            component for component in components if not component.isdisjoint(edge)
        ]
        components = [
            component for component in components if component.isdisjoint(edge)
        ]
        components.append(set(edge).union(*overlapping))
    return components
