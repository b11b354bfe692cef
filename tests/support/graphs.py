"""Helpers that return connected components as sorted lists for comparison."""

from collections.abc import Hashable, Iterable


def reference_components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[list]:
    """Compute the connected components of an edge list by merging sets."""
    component_by_node: dict[Hashable, frozenset] = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(map(sorted, set(component_by_node.values())))


def group_nodes_by_label(
    node_labels: Iterable[tuple[Hashable, Hashable]],
) -> list[list]:
    """Return sorted groups of nodes that share a label."""
    groups: dict[Hashable, list] = {}
    for node, label in node_labels:
        groups.setdefault(label, []).append(node)
    return sorted(map(sorted, groups.values()))
