"""Exact nearest-neighbour search over integer points using a vantage-point tree (Yianilos, 1993).

Squared distances are integers and bounds are rounded outwards, so rounding errors cannot affect the result.
"""

import math
from typing import NamedTuple

import numpy as np


def to_integer_array(values: np.ndarray) -> np.ndarray:
    """Convert integer-valued rows to int64, or to Python integers if their squared distances could overflow."""
    if np.abs(values).max(initial=0) <= math.isqrt(2**59 // values.shape[1]):
        return values.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(values)


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    deltas = points - others
    return (deltas * deltas).sum(axis=1)


def _integer_sqrt(squares: np.ndarray) -> np.ndarray:
    """Return the element-wise square roots, rounded down."""
    if squares.dtype == object:
        return np.frompyfunc(math.isqrt, 1, 1)(squares)
    roots = np.sqrt(squares).astype(np.int64)
    return roots - (roots * roots > squares) + ((roots + 1) ** 2 <= squares)


class VantageTree(NamedTuple):
    """An array-backed vantage-point tree, where node ``i`` is point ``i`` and node 0 is the root.

    Each node has two ``children`` (-1 if absent), whose subtrees hold the nearer and the farther half of its
    descendants. ``nearest`` and ``farthest`` bound the distance from the node to the points in each subtree.
    """

    points: np.ndarray
    children: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray) -> "VantageTree":
        """Build a tree that is balanced even if there are duplicate points.

        Each subtree's vantage point is its point farthest from the parent node.
        """
        points = to_integer_array(points)
        tree = cls(
            points,
            np.full((len(points), 2), -1),
            *np.zeros((2, len(points), 2), points.dtype)
        )
        stack = [(0, np.arange(1, len(points)))]
        while stack:
            node, descendants = stack.pop()
            distances = _integer_sqrt(
                _squared_distances(points[descendants], points[node])
            )
            for side, half in enumerate(
                np.array_split(np.argsort(distances, kind="stable"), 2)
            ):
                if len(half):
                    tree.children[node, side] = descendants[half[-1]]
                    tree.nearest[node, side], tree.farthest[node, side] = (
                        distances[half[0]],
                        distances[half[-1]] + 1,
                    )
                    stack.append((descendants[half[-1]], descendants[half[:-1]]))
        return tree

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each query's nearest point and its squared distance. Ties go to the lowest index.

        ``queries`` must come from ``to_integer_array``. The search is best-first and vectorized across queries: each
        query has its own frontier and always visits the subtree with the smallest lower bound. A subtree whose bound
        equals the best distance so far is still visited, as it may contain a tie.
        """
        best_sq_dists = np.zeros(len(queries), np.result_type(queries, self.points))
        best_nodes = np.full(len(queries), -1)
        active = np.arange(len(queries))
        frontier = np.zeros((len(queries), 1), int)
        bounds = best_sq_dists[:, None].copy()
        while len(active):
            selected = np.arange(len(active)), bounds.argmin(axis=1)
            node = frontier[selected]
            best_sq_dist = best_sq_dists[active]
            best_node = best_nodes[active]
            sq_dists = _squared_distances(queries[active], self.points[node])
            is_better = (
                (best_node < 0)
                | (sq_dists < best_sq_dist)
                | ((sq_dists == best_sq_dist) & (node < best_node))
            )
            best_sq_dists[active[is_better]], best_nodes[active[is_better]] = (
                sq_dists[is_better],
                node[is_better],
            )

            distance = _integer_sqrt(sq_dists)[:, None]
            radius = _integer_sqrt(best_sq_dists[active])
            children = self.children[node]
            lower_bounds = np.maximum(
                self.nearest[node] - distance - 1, distance - self.farthest[node]
            )
            # The search radius only shrinks, so a missing child with a bound beyond it is never visited.
            child_bounds = np.where(
                children < 0,
                radius[:, None] + 1,
                np.maximum(lower_bounds, bounds[selected][:, None]),
            )
            frontier[selected], bounds[selected] = children[:, 0], child_bounds[:, 0]
            frontier = np.hstack([frontier, children[:, 1:]])
            bounds = np.hstack([bounds, child_bounds[:, 1:]])
            has_candidates = bounds.min(axis=1) <= radius
            active = active[has_candidates]
            frontier = frontier[has_candidates]
            bounds = bounds[has_candidates]
        return best_nodes, best_sq_dists
