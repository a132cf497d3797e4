"""The in-memory part of the vector index: a nearest-neighbour graph over balanced centroids.

All vectors are L2-normalized, and all distances are cosine distances (1 - cosine similarity).
"""

from dataclasses import dataclass

import numpy as np

_SPLIT_ITERATIONS = 8
_BATCH_ROWS = 256
_EPSILON = 1e-9


def fit_balanced_centroids(
    sample: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids of `n_clusters` equal-sized clusters, by balanced bisecting k-means."""
    if n_clusters == 1:
        centroid = sample.mean(axis=0, keepdims=True)
        return centroid / max(np.linalg.norm(centroid), _EPSILON)
    split_idx = len(sample) * (n_clusters // 2) // n_clusters
    direction = rng.normal(size=sample.shape[1])
    for _ in range(_SPLIT_ITERATIONS):
        lower, upper = np.split(sample[np.argsort(sample @ direction)], [split_idx])
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    halves = (lower, n_clusters // 2), (upper, n_clusters - n_clusters // 2)
    return np.vstack([fit_balanced_centroids(*half, rng) for half in halves])


@dataclass(frozen=True)
class ProbeSettings:
    """Search parameters that control which posting lists a query probes.

    Of the `beam` nearest lists, only those within `ratio` times the smallest distance are read.
    """

    beam: int
    ratio: float


@dataclass(frozen=True)
class CentroidGraph:
    """A k-nearest-neighbour graph of centroids, with extra ring edges to keep it connected."""

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, degree: int = 16) -> "CentroidGraph":
        nearest = [
            np.argsort(-centroids[start : start + _BATCH_ROWS] @ centroids.T)[
                :, 1 : degree + 1
            ]
            for start in range(0, len(centroids), _BATCH_ROWS)
        ]
        ring = np.roll(np.arange(len(centroids)), -1)
        return cls(centroids, np.column_stack([np.vstack(nearest), ring]))

    def assign(
        self, vectors: np.ndarray, replicas: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign vectors to posting lists and return parallel arrays of row indices and list ids.

        Each vector goes to its nearest list. Boundary vectors are also replicated to lists within
        `ratio` times the smallest distance. A candidate centroid is pruned if it is closer to an
        already selected one than to the vector, because a query would probe both lists anyway.
        """
        distances = 1 - vectors @ self.centroids.T
        nearest = np.argsort(distances, kind="stable")[:, :replicas]
        distances = np.take_along_axis(distances, nearest, axis=1).clip(_EPSILON)
        is_selected = distances <= ratio * distances[:, :1]
        candidates = self.centroids[nearest]
        for rank in range(1, nearest.shape[1]):
            pair_distances = 1 - np.einsum(
                "vd,vcd->vc", candidates[:, rank], candidates[:, :rank]
            )
            is_redundant = is_selected[:, :rank] & (
                pair_distances < distances[:, rank, None]
            )
            is_selected[:, rank] &= ~is_redundant.any(axis=1)
        return np.nonzero(is_selected)[0], nearest[is_selected]

    def search(self, query: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Find the `beam` nearest posting lists using beam search.

        Returns the list ids and each list's distance divided by the smallest distance.
        """
        frontier = np.arange(0, len(self.centroids), int(len(self.centroids) ** 0.5))
        is_visited, is_expanded = np.zeros((2, len(self.centroids)), bool)
        best = np.empty(0, np.int64)
        distances = np.empty(0)
        while len(frontier):
            is_visited[frontier] = True
            distances = np.append(distances, 1 - self.centroids[frontier] @ query)
            nearest = np.argsort(distances, kind="stable")[:beam]
            best = np.append(best, frontier)[nearest]
            distances = distances[nearest]
            neighbours = self.neighbours[best[~is_expanded[best]]]
            is_expanded[best] = True
            frontier = np.unique(neighbours[~is_visited[neighbours]])
        distances = distances.clip(_EPSILON)
        return best, distances / distances[0]

    def probe(self, query: np.ndarray, settings: ProbeSettings) -> np.ndarray:
        list_ids, ratios = self.search(query, settings.beam)
        return list_ids[ratios <= settings.ratio]

    def calibrate(
        self, ground_truth: list[tuple[np.ndarray, list]], recall: float
    ) -> ProbeSettings:
        """Find the smallest beam width, then the smallest ratio, that achieve the target `recall`.

        `ground_truth` pairs each sample query with its true nearest neighbours, each represented by
        the ids of the posting lists that contain it.
        """
        beam = 4
        while ground_truth and beam < len(self.centroids):
            beam = min(beam + beam // 2, len(self.centroids))
            required_ratios = []
            for query, neighbour_lists in ground_truth:
                list_ids, ratios = self.search(query, beam)
                ratio_by_list = np.full(len(self.centroids), np.inf)
                ratio_by_list[list_ids] = ratios
                required_ratios += [ratio_by_list[ids].min() for ids in neighbour_lists]
            if np.isfinite(
                ratio := np.quantile(required_ratios, recall, method="higher")
            ):
                return ProbeSettings(beam, float(ratio))
        return ProbeSettings(len(self.centroids), np.inf)
