"""Cover trees for largest inner products: points of one length, so that near means a large product.

A point is given one more coordinate, which brings all points of a tree to the
same length. The inner product with a query then follows from the distance to
it, and a node's covering radius bounds the products of everything below it.
"""

from __future__ import annotations

import heapq

import numpy as np

#: Groups of at most so many points are not split further.
LEAF_POINTS = 32
#: Points whose distances are taken at a time while a group is being covered.
CHUNK = 256
#: Pairs of a query and a point that are looked at together at most.
SEARCHED_PAIRS = 1 << 22


class CoverTree:
    """A tree over the rows of ``points``, whole numbers held as doubles.

    Every point is one node. The children of a node are the points that cover
    what lies farther from it than half its radius, half of that, and so on
    down; each covers all points within half the radius at its level, and no two
    centres of a level lie closer together than that.
    """

    def __init__(self, points: np.ndarray):
        squares = np.einsum("ij,ij->i", points, points)
        self.points, self.square = points, float(squares.max(initial=0.0))
        self.radius = np.zeros(len(points))
        self.inner = np.zeros(len(points), bool)
        self.children: dict[int, np.ndarray] = {}
        if len(points):
            self._raised = np.column_stack([points, np.sqrt(self.square - squares)])
            self._split_all()
            del self._raised

    def _distances(self, centres: np.ndarray, others: np.ndarray) -> np.ndarray:
        """All centres and points lie ``sqrt(square)`` from the origin."""
        products = self._raised[centres] @ self._raised[others].T
        return np.sqrt(np.maximum(2 * (self.square - products), 0.0))

    def _split_all(self) -> None:
        rest = np.arange(1, len(self.points))
        open_groups = [(0, rest, self._distances(np.array([0]), rest)[0])]
        while open_groups:
            node, rest, distance = open_groups.pop()
            if not len(rest):
                continue
            self.radius[node] = distance.max()
            children = []
            while len(rest) > LEAF_POINTS and distance.max() > 0:
                half = distance.max() / 2
                far = distance > half
                for centre, own, at in self._cover(rest[far], half):
                    children.append(np.array([centre]))
                    open_groups.append((centre, own, at))
                rest, distance = rest[~far], distance[~far]
            self.inner[node] = True
            self.children[node] = np.concatenate([*children, rest]).astype(np.int64)

    def _cover(self, rest: np.ndarray, radius: float):
        """Centres among ``rest`` with the points within ``radius`` that each takes, and their distances."""
        while len(rest):
            tried = rest[:CHUNK]
            distance = self._distances(tried, rest)
            left = np.ones(len(rest), bool)
            for i, centre in enumerate(tried):
                if left[i]:
                    left[i] = False
                    own = np.flatnonzero(left & (distance[i] <= radius))
                    left[own] = False
                    yield int(centre), rest[own], distance[i, own]
            rest = rest[left]

    def largest(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, allowed, k: int):
        """(query, point, product) arrays that hold each query's ``k`` largest products from ``low`` to ``high``.

        ``allowed(queries, points)`` is a matrix that tells which pairs count.
        Of equal products the points with smaller numbers count first. Queries
        are taken in portions, so that memory does not grow with their number.
        """
        portion = max(1, SEARCHED_PAIRS // max(1, len(self.points)))
        found = []
        for start in range(0, len(queries) or 1, portion):
            some = slice(start, start + portion)
            query, point, product = self._largest(queries[some], low[some], high[some], lambda q, p: allowed(q + start, p), k)
            found.append((query + start, point, product))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _largest(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, allowed, k: int):
        """``largest`` for one portion of the queries.

        Nodes are opened in the order of the best product that they may hold; a
        node is passed over by each query whose window, or whose ``k`` best so
        far, lies outside its bounds.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if not len(self.points) or not len(queries):
            return found[0]
        least = low.astype(np.float64).copy()
        best = np.full((len(queries), k), -np.inf)
        lengths = np.einsum("ij,ij->i", queries, queries)

        def verify(asking: np.ndarray, points: np.ndarray, products: np.ndarray) -> None:
            counted = (products >= least[asking][:, None]) & (products <= high[asking][:, None]) & allowed(asking, points)
            products = np.where(counted, products, -np.inf)
            merged = np.concatenate([best[asking], products], axis=1)
            best[asking] = np.partition(merged, merged.shape[1] - k, axis=1)[:, -k:]
            least[asking] = np.maximum(least[asking], best[asking].min(axis=1))
            q, p = np.nonzero(products >= least[asking][:, None])
            found.append(_first(asking[q], points[p], products[q, p], k))

        def bounds(asking: np.ndarray, products: np.ndarray, radius: np.ndarray):
            """Least and greatest product within ``radius`` of points with these products, a little wider for rounding."""
            together = lengths[asking][:, None] + self.square
            distance = np.sqrt(np.maximum(together - 2 * products, 0.0))
            slack = 0.5 + 1e-9 * together
            return (together - (distance + radius) ** 2) / 2 - slack, (together - np.maximum(distance - radius, 0.0) ** 2) / 2 + slack

        everyone, root = np.arange(len(queries)), np.array([0])
        products = queries @ self.points[root].T
        verify(everyone, root, products)
        lowest, highest = bounds(everyone, products, self.radius[root])
        waiting = [(-float(highest.max()), 0, everyone, lowest[:, 0], highest[:, 0])]
        while waiting:
            _, node, asking, lowest, highest = heapq.heappop(waiting)
            needed = (highest >= least[asking]) & (lowest <= high[asking])
            asking = asking[needed]
            if not self.inner[node] or not len(asking):
                continue
            points = self.children[node]
            products = queries[asking] @ self.points[points].T
            verify(asking, points, products)
            inner = np.flatnonzero(self.inner[points])
            if len(inner):
                lowest, highest = bounds(asking, products[:, inner], self.radius[points[inner]])
                for column, child in enumerate(points[inner]):
                    heapq.heappush(waiting, (-float(highest[:, column].max()), int(child), asking, lowest[:, column], highest[:, column]))
        return _first(*(np.concatenate(x) for x in zip(*found)), k)


def _first(query: np.ndarray, point: np.ndarray, product: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's first ``k`` rows by falling product, then by point."""
    order = np.lexsort((point, -product, query))
    query, point, product = query[order], point[order], product[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], point[kept], product[kept]
