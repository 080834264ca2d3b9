"""Pure Python reference implementations of the distributed algorithms, for small test inputs."""

from itertools import combinations


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, x in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, y in enumerate(right, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (x != y))
            )
    return row[-1]


def follow_chain(pointers: dict, node) -> tuple:
    """Follow pointers from a node and return its target, hop count and cycle flag."""
    visited = []
    while node in pointers and node not in visited:
        visited.append(node)
        node = pointers[node]
    if node in visited:
        return min(visited[visited.index(node) :]), None, True
    return node, len(visited), False


def connected_components(edges) -> list[set]:
    components = []
    for a, b in edges:
        if a != b:
            to_merge = [nodes for nodes in components if a in nodes or b in nodes]
            components = [nodes for nodes in components if nodes not in to_merge] + [
                {a, b}.union(*to_merge)
            ]
    return components


def similar_pairs(sets: dict, threshold: float) -> dict:
    similarities = (
        ((a, b), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return {pair: jaccard for pair, jaccard in similarities if jaccard >= threshold}
