"""Brute-force reference implementations shared by several tests."""


def find_components(edges):
    """Return the connected components as a sorted list of sorted node lists."""
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        sorted(nodes) for node, nodes in component_by_node.items() if node == min(nodes)
    )
