"""Brute-force reference algorithms used to verify the distributed implementations."""


def find_connected_components(edges):
    """Return the connected components of an edge list as sorted lists of nodes."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    return sorted(
        sorted(component)
        for node, component in component_by_node.items()
        if node == min(component)
    )


def traverse_chain(node, successors):
    """Return the path from `node` to the end of its chain, or None if the chain has a cycle."""
    path = [node]
    while (node := successors[node]) in successors:
        if node in path:
            return None
        path.append(node)
    return path


def edit_distance(a, b, limit):
    """Return the Levenshtein distance in code points, or any value above `limit` if it exceeds it."""
    if abs(len(a) - len(b)) > limit:
        return limit + 1
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        if min(row) > limit:
            return limit + 1
    return row[-1]
