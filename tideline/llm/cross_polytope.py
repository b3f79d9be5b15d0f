"""Cross-polytope locality-sensitive hashing (LSH): randomly rotate a vector and hash it to the nearest signed axis."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

ROTATIONS = 3
MIN_AXES, MAX_AXES = 16, 256
BUCKET_ROWS = 256
NUM_TRIAL_PAIRS = 4096


@dataclass(frozen=True)
class HashTables:
    """Independent multi-probe LSH tables. A bucket combines one vertex per polytope; ``axes`` gives their dimensions.

    In each table, a vector probes its own bucket and the next closest ones, for a total of ``probes``.
    """

    axes: tuple[int, ...]
    tables: int = 1
    probes: int = 3
    seed: int = 0

    @classmethod
    def planned(
        cls, num_rows: int, dimensions: int, min_cosine: float, recall: float
    ) -> HashTables:
        """Size the tables to keep buckets small for ``num_rows`` random vectors, and use enough to reach ``recall``."""
        max_axes = min(max(_next_power_of_two(dimensions), MIN_AXES), MAX_AXES)
        axes = [max_axes]
        load_factor = num_rows * cls.probes / (2 * max_axes) / BUCKET_ROWS
        while load_factor > 1:
            axes.append(min(math.ceil(load_factor / 2) + 1, max_axes))
            load_factor /= 2 * axes[-1]
        single_table = cls(tuple(axes))
        miss_rate = max(
            1 - single_table.meeting_rate(max_axes, min_cosine), 1 / NUM_TRIAL_PAIRS
        )
        return replace(
            single_table,
            tables=math.ceil(
                math.log(1 - recall) / math.log(min(miss_rate, 1 - 1 / NUM_TRIAL_PAIRS))
            ),
        )

    @property
    def visits(self) -> int:
        return self.tables * self.probes

    def meeting_rate(self, dimensions: int, cosine: float) -> float:
        """Estimate the bucket collision probability for random pairs with the given cosine similarity."""
        left, noise = np.random.default_rng(self.seed).normal(
            size=(2, NUM_TRIAL_PAIRS, dimensions)
        )
        left /= np.linalg.norm(left, axis=1, keepdims=True)
        noise -= left * (left * noise).sum(axis=1, keepdims=True)
        right = cosine * left + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(
            noise, axis=1, keepdims=True
        )
        return (
            (self.buckets(left)[:, :, None] == self.buckets(right)[:, None, :])
            .any(axis=(1, 2))
            .mean()
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ids that each vector probes, ordered by table. Later tables have higher ids."""
        padded = np.zeros(
            (max(_next_power_of_two(vectors.shape[1]), self.axes[0]), len(vectors)),
            np.float32,
        )
        padded[: vectors.shape[1]] = vectors.T
        return np.hstack([self._probed(padded, table) for table in range(self.tables)])

    def _probed(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Beam-search the polytopes for the vertex combinations with the lowest squared gaps to the best scores."""
        codes = np.full((vectors.shape[1], 1), table)
        costs = np.zeros((vectors.shape[1], 1), np.float32)
        for polytope, axes in enumerate(self.axes):
            rotated = rotate(
                vectors, np.random.default_rng([self.seed, table, polytope])
            )[:axes].T
            scores = np.hstack([rotated, -rotated])
            vertices, gaps = _smallest_k(
                scores.max(axis=1, keepdims=True) - scores, self.probes
            )
            candidate_codes = (
                codes[:, :, None] * 2 * axes + vertices[:, None, :]
            ).reshape(len(codes), -1)
            best_idx, costs = _smallest_k(
                (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(len(codes), -1),
                self.probes,
            )
            codes = np.take_along_axis(candidate_codes, best_idx, axis=1)
        return codes


def rotate(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rotate column vectors with rounds of random sign flips and the fast Walsh-Hadamard transform, O(d log d) each."""
    size = len(vectors)
    for signs in rng.choice(
        np.array([-1, 1], vectors.dtype) * size**-0.5, (ROTATIONS, size, 1)
    ):
        vectors = np.ascontiguousarray(vectors * signs)
        for level in range(size.bit_length() - 1):
            upper, lower = vectors.reshape(1 << level, 2, -1).transpose(1, 0, 2)
            upper[:], lower[:] = upper + lower, upper - lower
    return vectors


def _smallest_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` smallest entries. Ties go to the first on every platform."""
    rows = np.arange(len(values))
    remaining = values.copy()
    indices = []
    for _ in range(min(k, values.shape[1])):
        indices.append(remaining.argmin(axis=1))
        remaining[rows, indices[-1]] = np.inf
    indices = np.stack(indices, axis=1)
    return indices, np.take_along_axis(values, indices, axis=1)


def _next_power_of_two(dimensions: int) -> int:
    return 1 << (dimensions - 1).bit_length()
