"""Binary codes for vectors using iterative quantisation (ITQ; Gong and Lazebnik, 2011).

For multi-index hashing, each code is split into substrings, one key per hash table (Norouzi,
Punjani and Fleet, 2012). Similar vectors have similar codes, so they are likely to match exactly
on at least one substring.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

ROTATION_BITS = 64
SIGNATURE_BITS = 256
MAX_TABLES = 1024
TARGET_BUCKET_SIZE = 48


@dataclass(frozen=True)
class Quantiser:
    """Encodes unit vectors as binary codes, with one sign bit per hyperplane.

    The hyperplanes in `planes` pass through `centre`. The first `tables` substrings of `table_bits`
    bits are the hash table keys. The first `SIGNATURE_BITS` bits form the signature, and near
    duplicates are expected to have signatures within Hamming distance `radius`.
    """

    centre: np.ndarray
    planes: np.ndarray
    tables: int
    table_bits: int
    radius: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_rows: int, cosine: float, recall: float
    ) -> Quantiser:
        """Fit on a sample drawn from `num_rows` unit vectors, targeting `recall` at `cosine`.

        A single rotation yields too few bits for a large dataset, so several are concatenated.
        """
        rng = np.random.default_rng(0)
        centre = sample.mean(axis=0)
        centred = sample - centre
        pca_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -ROTATION_BITS:]
        projected = (centred @ pca_axes).astype(np.float32)

        def extend_planes(planes: np.ndarray, bits: int) -> np.ndarray:
            num_rotations = math.ceil((bits - planes.shape[1]) / pca_axes.shape[1])
            new_planes = [
                pca_axes @ learn_rotation(projected, rng) for _ in range(num_rotations)
            ]
            return np.hstack([planes, *new_planes])

        planes = extend_planes(pca_axes[:, :0], SIGNATURE_BITS)
        neighbours = _rotate_to_cosine(sample, cosine, rng) - centre
        flipped_bits = ((centred @ planes > 0) != (neighbours @ planes > 0))[
            :, :SIGNATURE_BITS
        ]
        distances = flipped_bits.sum(axis=1)
        radius = math.ceil(np.quantile(distances, 0.99) + math.sqrt(SIGNATURE_BITS))
        tables, bits = _choose_table_layout(
            1 - distances / SIGNATURE_BITS, num_rows, recall
        )
        return cls(centre, extend_planes(planes, tables * bits), tables, bits, radius)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed signature and hash table keys for each unit vector."""
        bits = (
            fold_dimensions(vectors, len(self.centre)) - self.centre
        ) @ self.planes > 0
        shape = (len(bits), self.tables, self.table_bits)
        substrings = bits[:, : self.tables * self.table_bits].reshape(shape)
        keys = substrings @ (1 << np.arange(self.table_bits))
        return np.packbits(bits[:, :SIGNATURE_BITS], axis=1), keys


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, num_iterations: int = 20
) -> np.ndarray:
    """Learn the ITQ rotation that minimises the binary quantisation error of centred points."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q.astype(
        points.dtype
    )
    for _ in range(num_iterations):
        codes = np.sign(points @ rotation)
        # Regularise towards the previous rotation to fix directions that the data does not span.
        u, _, vt = np.linalg.svd(points.T @ codes + 1e-3 * rotation)
        rotation = u @ vt
    return rotation


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Hamming distances between two matrices of signatures."""
    differing_bits = (
        left.view(np.uint64).T[:, :, None] ^ right.view(np.uint64).T[:, None, :]
    )
    return sum(np.bitwise_count(differing_bits).astype(np.int16))


def fold_dimensions(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Resize vectors to `dimensions` by zero-padding and summing chunks of that length."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % dimensions)))
    return padded.reshape(len(vectors), -1, dimensions).sum(axis=1)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector towards another until its similarity to the original equals `cosine`."""
    targets = np.roll(vectors, 1, axis=0) + rng.normal(scale=1e-6, size=vectors.shape)
    orthogonal = targets - vectors * np.sum(targets * vectors, axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-30)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def _choose_table_layout(
    bit_match_rates: np.ndarray, num_rows: int, recall: float
) -> tuple[int, int]:
    """Choose the number of hash tables and the bits per key.

    Starts from the key length needed for `TARGET_BUCKET_SIZE` and shortens it until `recall` can be
    met within `MAX_TABLES` tables.
    """
    for bits in range(math.ceil(math.log2(num_rows / TARGET_BUCKET_SIZE)), 0, -1):
        table_miss_prob = 1 - bit_match_rates**bits
        miss_prob = np.ones_like(bit_match_rates)
        for tables in range(1, MAX_TABLES + 1):
            miss_prob *= table_miss_prob
            if miss_prob.mean() <= 1 - recall:
                return tables, bits
    return 1, 0
