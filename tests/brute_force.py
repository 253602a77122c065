"""Brute-force reference implementations of the operators, using Python lists."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product
from math import floor


def build_adjacency(edges):
    """Map each vertex to its set of successors, ignoring self-loops and edges with a null endpoint."""
    graph = {}
    for src, dst in edges:
        if src is not None and dst is not None:
            graph.setdefault(dst, set())
            graph.setdefault(src, set()).update({dst} - {src})
    return graph


def paths(edges, k):
    """Yield all simple paths with 1 to ``k`` vertices."""
    graph = build_adjacency(edges)
    frontier = [(vertex,) for vertex in graph]
    for _ in range(k):
        yield from frontier
        frontier = [
            (*path, neighbour)
            for path in frontier
            for neighbour in graph[path[-1]]
            if neighbour not in path
        ]


def cycles(edges, *lengths):
    """Return the cycles of the given lengths, each starting at its smallest vertex."""
    graph = build_adjacency(edges)
    closed_paths = (
        path for path in paths(edges, max(lengths)) if path[0] in graph[path[-1]]
    )
    return sorted(
        path for path in closed_paths if len(path) in lengths and path[0] == min(path)
    )


def bfs_distances(graph, start, max_hops=None):
    """Return the hop count from ``start`` to each reachable vertex, up to ``max_hops`` if given."""
    distances, queue = {start: 0}, [start]
    for vertex in queue:
        if distances[vertex] != max_hops:
            unvisited = [
                neighbour for neighbour in graph[vertex] if neighbour not in distances
            ]
            distances.update(dict.fromkeys(unvisited, distances[vertex] + 1))
            queue += unvisited
    return distances


def strong_components(edges):
    """Return strongly connected components as ``(vertex, smallest member, size)`` rows."""
    graph = build_adjacency(edges)
    reachable = {vertex: bfs_distances(graph, vertex) for vertex in graph}
    components = {
        vertex: [other for other in reachable[vertex] if vertex in reachable[other]]
        for vertex in graph
    }
    return sorted(
        (vertex, min(members), len(members)) for vertex, members in components.items()
    )


def weak_components(edges):
    """Return weakly connected components as ``(vertex, smallest member, size)`` rows."""
    return strong_components([*edges, *((dst, src) for src, dst in edges)])


def core_numbers(edges):
    """Compute ``(vertex, core number)`` rows by repeatedly removing a minimum-degree vertex."""
    graph = build_adjacency([*edges, *((dst, src) for src, dst in edges)])
    cores = {}
    core_number = 0
    while graph:
        vertex = min(graph, key=lambda candidate: len(graph[candidate]))
        cores[vertex] = core_number = max(core_number, len(graph[vertex]))
        for neighbour in graph.pop(vertex):
            graph[neighbour].remove(vertex)
    return sorted(cores.items())


def shortest_cycles(graph, start):
    """Return the length and count of the shortest closed walks from ``start``, which are always cycles."""
    walk_counts = Counter({start: 1})
    for length in range(1, len(graph) + 1):
        next_counts = Counter()
        for vertex, count in walk_counts.items():
            next_counts.update(dict.fromkeys(graph.get(vertex, ()), count))
        walk_counts = next_counts
        if walk_counts[start]:
            return length, walk_counts[start]
    return None, 0


def pagerank(weights, iterations):
    """Compute PageRank scores. ``weights`` maps every vertex to a ``{successor: weight}`` mapping."""
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(iterations):
        dangling_mass = sum(scores[vertex] for vertex in weights if not weights[vertex])
        next_scores = dict.fromkeys(
            weights, (0.15 + 0.85 * dangling_mass) / len(weights)
        )
        for vertex, out_weights in weights.items():
            total_weight = sum(out_weights.values())
            for successor, weight in out_weights.items():
                next_scores[successor] += 0.85 * scores[vertex] * weight / total_weight
        scores = next_scores
    return scores


def token_set(tokens):
    """Return the distinct non-null tokens."""
    return frozenset(tokens or ()) - {None}


def round_ratio_half_up(numerator, denominator):
    """Return the ratio rounded half-up to six decimal places."""
    return floor(Fraction(numerator, denominator) * 10**6 + Fraction(1, 2)) / 10**6


def jaccard(first, second):
    """Return the rounded Jaccard similarity of two sets."""
    return round_ratio_half_up(len(first & second), len(first | second))


def best_scores(r, s, threshold, score_fn=jaccard):
    """Return the highest score that meets ``threshold`` for each id pair with overlapping tokens."""
    best = defaultdict(float)
    for (r_id, r_set), (s_id, s_set) in product(
        *([(i, token_set(tokens)) for i, tokens in side] for side in (r, s))
    ):
        if (
            not r_set.isdisjoint(s_set)
            and round(score_fn(r_set, s_set), 6) >= threshold
        ):
            best[r_id, s_id] = max(best[r_id, s_id], score_fn(r_set, s_set))
    return dict(best)


def scores_to_rows(scores):
    """Convert a ``{pair: score}`` mapping to sorted rows."""
    return sorted((*pair, score) for pair, score in scores.items())


def greedy_matching(scores):
    """Match pairs one-to-one in descending score order, skipping ids that are already matched."""
    matches = {}
    for r_id, s_id in sorted(scores, key=lambda pair: (-scores[pair], pair)):
        if all(r_id != left and s_id != right for left, right in matches):
            matches[r_id, s_id] = scores[r_id, s_id]
    return matches


def recommendations(ratings, groups, k, prior_users=20):
    """Return each user's top ``k`` unrated items as ``(user, rank, item, score)``. ``groups`` maps user to group."""
    liked = [(user, item) for user, item, stars in ratings if stars >= 4]
    group_likes = Counter((groups[user], item) for user, item in liked)
    total_likes = Counter(item for _, item in liked)
    n_ratings = Counter(item for _, item, _ in ratings)
    sizes = Counter(groups.values())
    result = []
    for user, group in sorted(groups.items()):
        unrated = n_ratings.keys() - {
            item for rater, item, _ in ratings if rater == user
        }
        likes = {
            item: group_likes[group, item]
            + prior_users * total_likes[item] / len(groups)
            for item in unrated
        }
        top_k = sorted(
            unrated,
            key=lambda item: (-likes[item], -total_likes[item], -n_ratings[item], item),
        )[:k]
        result += [
            (user, rank, item, likes[item] / (sizes[group] + prior_users))
            for rank, item in enumerate(top_k, 1)
        ]
    return result
