"""Cover trees over unit vectors (Beygelzimer et al., 2006) and dual-tree traversal.

On the unit sphere, a cosine similarity of at least c means a distance of at most sqrt(2 - 2c). The
root covers the sphere with radius 2, and each level halves the radius. A node is its own first
child, so a tree is stored as an ordering of its points plus the level at which each becomes a
centre. A node is the contiguous slice from its centre to the next centre at its level.
"""

import numpy as np

from tillcast.llm.arrays import concat_ranges, union_components

# Leaf level: every point is its own node, including duplicates.
MAX_LEVEL = 10
NODE_BATCH_SIZE = 128
# Bounds on the rounding error of a cosine, and of a distance derived from one.
COSINE_TOLERANCE = 1e-12
DISTANCE_TOLERANCE = 1e-5


def level_radius(level: int) -> float:
    """Return the covering radius of a node at the given level."""
    return 2.0 ** (1 - level)


def chord_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale each by an exact power of two so squares cannot overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit L2 norm."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a cover tree over unit vectors; return the point order and the levels in that order."""
    order = np.arange(len(points))
    levels = np.full(len(points), MAX_LEVEL)
    levels[:1], stack = 0, [(0, len(points), 1)]
    while stack:
        start, stop, level = stack.pop()
        children = _build_epsilon_net(points[order[start:stop]], level_radius(level))
        order[start:stop] = order[start:stop][np.argsort(children, kind="stable")]
        sizes = np.unique_counts(children).counts
        offsets = start + np.cumsum(sizes) - sizes
        levels[offsets[1:]] = level
        if level + 1 < MAX_LEVEL:
            stack += [
                (offset, offset + size, level + 1)
                for offset, size in zip(offsets, sizes)
                if size > 1
            ]
    return order, levels


def _build_epsilon_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily assign each point to an earlier centre within `radius`, or make it a new centre."""
    centres = np.full(len(points), -1)
    while len(unassigned := np.flatnonzero(centres < 0)):
        candidates = unassigned[:NODE_BATCH_SIZE]
        within_radius = points[candidates] @ points[unassigned].T >= 1 - radius**2 / 2
        for point, covered in zip(candidates, within_radius):
            if centres[point] < 0:
                covered = unassigned[covered]
                centres[covered[centres[covered] < 0]] = point
    return centres


class CoverTree:
    """A cover tree over vectors already ordered and assigned levels by `build_cover_tree`."""

    def __init__(self, vectors: np.ndarray, levels: np.ndarray):
        self.vectors = rescale_vectors(vectors)
        self.points = normalize_vectors(vectors)
        self.levels = levels
        self._measured: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def nodes(self, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the centre, point count and farthest-point distance of each node at `level`."""
        if level not in self._measured:
            centres = np.flatnonzero(self.levels <= level)
            sizes = np.diff(centres, append=len(self.levels))
            distances = np.linalg.norm(
                self.points - self.points[np.repeat(centres, sizes)], axis=1
            )
            self._measured[level] = (
                centres,
                sizes,
                np.maximum.reduceat(distances, centres),
            )
        return self._measured[level]

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of `nodes` and, for each child, its parent's index in `nodes`."""
        centres, sizes, _ = (values[nodes] for values in self.nodes(level))
        starts, stops = np.searchsorted(
            self.nodes(level + 1)[0], [centres, centres + sizes]
        )
        return concat_ranges(starts, stops - starts), np.repeat(
            np.arange(len(nodes)), stops - starts
        )


class ThresholdJoin:
    """Similarity join that links all point pairs with cosine similarity of at least `threshold`.

    Pass the same tree twice for a self-join. Points in `left` are numbered first, followed by those
    in `right` if it is a different tree. Links are not materialised: `n_links` holds each point's
    link count, and `roots` holds the smallest point index in its connected component.
    """

    def __init__(self, left: CoverTree, right: CoverTree, threshold: float):
        self._left = left
        self._right = right
        self._threshold = threshold
        self._offset = 0 if left is right else len(left.points)
        self.n_links = np.zeros(self._offset + len(right.points), np.int64)
        self.roots = np.arange(len(self.n_links))
        self.pairs_measured = 0
        self._visit(0, np.arange(1), np.arange(1), np.ones((1, 1), bool))
        if left is right:
            # A self-join counts each link twice and matches every point with itself.
            self.n_links = self.n_links // 2 - 1

    def _visit(
        self, level: int, left: np.ndarray, right: np.ndarray, active: np.ndarray
    ) -> None:
        """Process the `active` node pairs, batching single-point leaves and larger nodes separately."""
        left_is_leaf = self._left.nodes(level)[1][left] == 1
        right_is_leaf = self._right.nodes(level)[1][right] == 1
        for columns in map(np.flatnonzero, (right_is_leaf, ~right_is_leaf)):
            mask = active.take(columns, axis=1)
            for group in (left_is_leaf, ~left_is_leaf):
                group = np.flatnonzero(group & mask.any(axis=1))
                for start in range(0, len(group), NODE_BATCH_SIZE):
                    rows = group[start : start + NODE_BATCH_SIZE]
                    compare = (
                        self._points
                        if left_is_leaf[rows[0]] and right_is_leaf[columns[0]]
                        else self._nodes
                    )
                    candidates = np.flatnonzero(mask[rows].any(axis=0))
                    compare(
                        level,
                        left[rows],
                        right[columns[candidates]],
                        mask[rows].take(candidates, axis=1),
                    )

    def _cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        self.pairs_measured += len(left) * len(right)
        return self._left.points[left] @ self._right.points[right].T

    def _nodes(
        self, level: int, left: np.ndarray, right: np.ndarray, active: np.ndarray
    ) -> None:
        """Compare node pairs using their covering radii.

        Prune pairs entirely out of range, link those entirely in range, and recurse into the rest.
        """
        a, a_sizes, a_radii = (values[left] for values in self._left.nodes(level))
        b, b_sizes, b_radii = (values[right] for values in self._right.nodes(level))
        excess_distance = chord_distance(self._cosines(a, b)) - chord_distance(
            self._threshold
        )
        margin = a_radii[:, None] + b_radii + DISTANCE_TOLERANCE
        self._link(a, a_sizes, b, b_sizes, active & (excess_distance < -margin))
        active = active & (np.abs(excess_distance) <= margin)
        if active.any():
            rows = np.flatnonzero(active.any(axis=1))
            columns = np.flatnonzero(active.any(axis=0))
            left, left_parents = self._left.children(level, left[rows])
            right, right_parents = self._right.children(level, right[columns])
            self._visit(
                level + 1,
                left,
                right,
                active[:, columns[right_parents]][rows[left_parents]],
            )

    def _points(
        self, level: int, left: np.ndarray, right: np.ndarray, active: np.ndarray
    ) -> None:
        """Link matching point pairs, recomputing borderline cosines from unnormalised vectors."""
        a = self._left.nodes(level)[0][left]
        b = self._right.nodes(level)[0][right]
        cosines = self._cosines(a, b)
        linked = active & (cosines >= self._threshold - COSINE_TOLERANCE)
        upper_bound = self._threshold + COSINE_TOLERANCE
        for row in np.flatnonzero(linked.any(axis=1)):
            if len(
                borderline := np.flatnonzero(linked[row] & (cosines[row] < upper_bound))
            ):
                x = self._left.vectors[a[row]]
                y = self._right.vectors[b[borderline]]
                exact = (x * y).sum(axis=1) / np.sqrt(
                    (x * x).sum() * (y * y).sum(axis=1)
                )
                linked[row, borderline] = exact >= self._threshold
        self._link(a, np.ones_like(a), b, np.ones_like(b), linked)

    def _link(self, a, a_sizes, b, b_sizes, linked: np.ndarray) -> None:
        """For each node pair in `linked`, link every point in one to every point in the other."""
        rows, columns = np.nonzero(linked)
        b = b + self._offset
        for centres, sizes, node_indices, other_sizes in (
            (a, a_sizes, rows, b_sizes[columns]),
            (b, b_sizes, columns, a_sizes[rows]),
        ):
            link_counts = np.bincount(node_indices, other_sizes, len(centres)).astype(
                np.int64
            )
            sizes = sizes * (link_counts > 0)
            points = concat_ranges(centres, sizes)
            self.n_links[points] += np.repeat(link_counts, sizes)
            self.roots = union_components(self.roots, points, np.repeat(centres, sizes))
        self.roots = union_components(self.roots, a[rows], b[columns])
