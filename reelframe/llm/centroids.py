"""The in-memory part of the vector index: balanced centroids and a proximity graph over them."""

from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 16

# Beam search expands at least this many of the nearest centroids found so far.
BEAM_WIDTH = 16

# Minimum distance between two centroids assigned the same vector, as a fraction of that vector's
# distance to the farther one.
_CLEARANCE = 0.5

_SPLIT_PASSES = 8
_BATCH_ROWS = 256


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, trading precision for speed."""
    squared_norms = np.square(points).sum(axis=1)[:, None] + np.square(others).sum(
        axis=1
    )
    return np.maximum(squared_norms - 2 * points @ others.T, 0)


def euclidean_distances(point: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances by direct subtraction, so equal vectors give equal results."""
    return np.sqrt(np.square(others - point).sum(axis=1))


def compute_balanced_centroids(
    points: np.ndarray, num_clusters: int
) -> list[np.ndarray]:
    """Return the centroids of equal-sized clusters, using recursive 2-means split at a quantile."""
    if num_clusters == 1:
        return [points.mean(axis=0)]
    num_left = num_clusters // 2
    split_index = len(points) * num_left // num_clusters
    direction = points[0] - points.mean(axis=0)
    for _ in range(_SPLIT_PASSES):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return compute_balanced_centroids(left, num_left) + compute_balanced_centroids(
        right, num_clusters - num_left
    )


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph over centroids.

    ``links`` holds the adjacency lists, and ``radii`` holds half the distance from each centroid to
    its nearest neighbour.
    """

    centres: np.ndarray
    links: list[np.ndarray]
    radii: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, num_clusters: int) -> "CentroidGraph":
        """Fit centroids and link each to its nearest neighbours.

        Each centroid is also linked to the next by index, which keeps the graph connected.
        """
        centroids = np.unique(compute_balanced_centroids(points, num_clusters), axis=0)
        adjacency = [set() for _ in centroids]
        radii = np.zeros(len(centroids))
        for node, centroid in enumerate(centroids):
            distances = euclidean_distances(centroid, centroids)
            nearest = np.argsort(distances, kind="stable")[1 : GRAPH_DEGREE + 1]
            radii[node] = distances[nearest[:1]].sum() / 2
            for neighbour in (*nearest.tolist(), (node + 1) % len(centroids)):
                adjacency[node].add(neighbour)
                adjacency[neighbour].add(node)
        return cls(
            centroids,
            [np.array(sorted(neighbours), np.int32) for neighbours in adjacency],
            radii,
        )

    def assign(self, points: np.ndarray, max_replicas: int, ratio: float) -> np.ndarray:
        """Assign each point to its nearest posting list, replicating boundary points to others.

        A replica's centroid must be within ``ratio`` times the distance to the nearest centroid. It
        must also be far enough from those already selected, as it would otherwise be probed along
        with them anyway. Rows are padded with -1.
        """
        assignments = np.full((len(points), max_replicas), -1, np.int32)
        for start in range(0, len(points), _BATCH_ROWS):
            sq_distances = squared_distances(
                points[start : start + _BATCH_ROWS], self.centres
            )
            candidate_ids = np.argsort(sq_distances, axis=1)[:, : 2 * max_replicas]
            sq_distances = np.take_along_axis(sq_distances, candidate_ids, axis=1)
            selected = sq_distances <= ratio**2 * sq_distances[:, :1]
            selected[:, 0] = True
            candidates = self.centres[candidate_ids]
            for rank in range(1, candidate_ids.shape[1]):
                sq_separations = np.square(
                    candidates[:, :rank] - candidates[:, rank, None]
                ).sum(axis=2)
                too_close = sq_separations < _CLEARANCE**2 * sq_distances[:, rank, None]
                is_redundant = (selected[:, :rank] & too_close).any(axis=1)
                selected[:, rank] &= ~is_redundant & (
                    selected[:, :rank].sum(axis=1) < max_replicas
                )
            rows, ranks = np.nonzero(selected)
            assignments[start + rows, selected.cumsum(axis=1)[rows, ranks] - 1] = (
                candidate_ids[rows, ranks]
            )
        return assignments

    def yardstick(self, nodes: np.ndarray, distances: np.ndarray) -> float:
        """Return the reference distance for ratio thresholds.

        This is the distance to the nearest centroid, or that centroid's radius if it is larger.
        """
        return max(
            distances.min(), self.radii[nodes[distances.argmin()]], np.finfo(float).tiny
        )

    def route(
        self, query: np.ndarray, ratio: float, list_sizes: np.ndarray, min_vectors: int
    ) -> np.ndarray:
        """Select the posting lists to probe for ``query`` using beam search.

        Returns the lists within ``ratio`` times the reference distance, plus any more needed to
        cover ``min_vectors`` vectors.
        """
        nodes = np.arange(0, len(self.centres), max(1, len(self.centres) // BEAM_WIDTH))
        distances = euclidean_distances(query, self.centres[nodes])
        seen, expanded = np.zeros((2, len(self.centres)), bool)
        seen[nodes] = True
        while True:
            order = np.argsort(distances, kind="stable")
            nodes, distances = nodes[order], distances[order]
            num_in_range = np.searchsorted(
                distances, ratio * self.yardstick(nodes, distances), side="right"
            )
            num_probes = max(
                num_in_range,
                np.searchsorted(np.cumsum(list_sizes[nodes]), min_vectors) + 1,
            )
            beam = nodes[: max(num_probes, BEAM_WIDTH)]
            frontier = beam[~expanded[beam]]
            if not len(frontier):
                return nodes[:num_probes]
            expanded[frontier] = True
            neighbours = np.concatenate([self.links[node] for node in frontier])
            new_nodes = np.unique(neighbours[~seen[neighbours]])
            seen[new_nodes] = True
            nodes = np.append(nodes, new_nodes)
            distances = np.append(
                distances, euclidean_distances(query, self.centres[new_nodes])
            )
