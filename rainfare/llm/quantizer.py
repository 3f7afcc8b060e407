"""Inverted-file product quantization (IVF-PQ; Jégou, Douze and Schmid, 2011), trained on an in-memory sample."""

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 8

_CODEBOOK_SIZE = 256
_KMEANS_ITERATIONS = 8
_VECTOR_BATCH_SIZE = 1024
_CALIBRATION_PAIRS = 2048

# Hold out 1/N of the vectors to calibrate the probe count.
_HOLDOUT_DIVISOR = 8


@dataclass(frozen=True)
class Quantizer:
    """An IVF-PQ model with a coarse centroid per inverted list, a residual codebook per subspace and a probe count."""

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, lists: int, cosine: float, recall: float
    ) -> "Quantizer":
        """Fit on unit vectors, with enough probes to reach ``recall`` for neighbors at exactly ``cosine`` similarity.

        Centroids are biased toward their training vectors, which therefore need fewer probes than unseen vectors.
        The probe count is calibrated on a held-out set to avoid this bias.
        """
        training, held_out = np.split(
            unit_vectors, [len(unit_vectors) - len(unit_vectors) // _HOLDOUT_DIVISOR]
        )
        centroids = _k_means(training, lists)
        residuals = _split_subspaces(
            unit_vectors - centroids[_nearest(unit_vectors, centroids)]
        )
        codebooks = np.array(
            [_k_means(subvectors, _CODEBOOK_SIZE) for subvectors in residuals]
        )
        return cls(
            centroids,
            codebooks,
            _calibrate_probe_count(held_out, centroids, cosine, recall),
        )

    def nearest_lists(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the inverted lists to probe for each vector, nearest first. The first is its assigned list."""
        return np.argsort(
            _squared_distances(unit_vectors, self.centroids), axis=1, kind="stable"
        )[:, : self.probes]

    def encode(
        self, unit_vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ code of each vector's residual (one byte per subspace) and its reconstruction error."""
        residuals = _split_subspaces(unit_vectors - self.centroids[list_ids])
        codes = np.array(
            [
                _nearest(subvectors, codebook)
                for subvectors, codebook in zip(residuals, self.codebooks, strict=True)
            ]
        )
        decoded = np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        return codes.T.astype(np.uint8), np.sqrt(
            ((residuals - decoded) ** 2).sum(axis=(0, 2))
        )

    def distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from a list's codes to unquantized queries, with one lookup per subspace."""
        total = np.zeros((len(codes), len(queries)), np.float32)
        for subvectors, codebook, subcodes in zip(
            _split_subspaces(queries - self.centroids[list_id]),
            self.codebooks,
            codes.T,
            strict=True,
        ):
            total += _squared_distances(codebook, subvectors)[subcodes]
        return np.sqrt(np.maximum(total, 0))


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(
        len(vectors), vectors.shape[1] // SUBSPACE_WIDTH, SUBSPACE_WIDTH
    ).swapaxes(0, 1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = left @ (-2 * right.T)
    distances += (right**2).sum(axis=1)
    distances += (left**2).sum(axis=1, keepdims=True)
    return distances


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(vectors, math.ceil(len(vectors) / _VECTOR_BATCH_SIZE))
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm. The input is already shuffled, so its first vectors serve as a random initialization."""
    centroids = vectors[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest(vectors, centroids)
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in vectors.T]
        )
        sizes = np.bincount(assignments, minlength=len(centroids))
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _calibrate_probe_count(
    unit_vectors: np.ndarray, centroids: np.ndarray, cosine: float, recall: float
) -> int:
    """Estimate the probe count needed to reach ``recall`` from the list assignments of synthetic neighbors.

    Neighbors are generated by rotating vectors by the threshold angle, along directions in which the data varies.
    """
    # Probe every list if the sample is too small to expect even one miss at the target recall.
    if len(unit_vectors) * (1 - recall) < 1:
        return len(centroids)
    queries, sample_a, sample_b = unit_vectors[
        np.random.default_rng(0).integers(
            len(unit_vectors), size=(3, _CALIBRATION_PAIRS)
        )
    ]
    tangents = (
        sample_a
        - sample_b
        - ((sample_a - sample_b) * queries).sum(axis=1, keepdims=True) * queries
    )
    tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), 1e-9)
    list_ids = _nearest(
        cosine * queries + math.sqrt(1 - cosine**2) * tangents, centroids
    )
    distances = _squared_distances(queries, centroids)
    required_probes = (
        distances <= np.take_along_axis(distances, list_ids[:, None], axis=1)
    ).sum(axis=1)
    return int(np.quantile(required_probes, recall, method="higher"))
