"""Euclidean p-stable locality-sensitive hashing (LSH) for unit vectors (Datar, Immorlica, Indyk and Mirrokni 2004)."""

import math
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np

# Quantisation width as a multiple of the match distance threshold. Hashes discriminate best near this value.
RELATIVE_WIDTH = 6.0
# Target number of unrelated vectors per bucket. This many comparisons cost about as much as shuffling a row.
FALSE_POSITIVES_PER_BUCKET = 256
# Projections use fixed-point values with this many steps per unit, which makes dot products exact.
# A vector therefore gets the same buckets on every machine and in every batch.
GRID = 1 << 20
N_SIGN_BITS = 128
# Fraction of the false negative budget allocated to the sign-bit filter.
SIGN_FILTER_MISS_FRACTION = 0.01


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart collide under one quantised Gaussian projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -ratio * ratio / 2
    )


@dataclass
class HashTables:
    """``n_tables`` hash functions, each combining ``n_projections`` projections quantised to bins of ``width``.

    With high probability, two vectors within the distance threshold differ in at most ``max_flips`` sign bits.
    """

    n_tables: int
    n_projections: int
    width: float
    max_flips: int
    seed: int
    _drawn: dict = field(default_factory=dict, repr=False)

    @classmethod
    def sized_for(
        cls, n_vectors: int, min_cosine: float, recall: float, seed: int = 0
    ) -> "HashTables":
        """Choose enough projections to keep buckets small and enough tables to reach the target ``recall``."""
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError("The cosine and the recall must lie between 0 and 1.")
        max_distance = math.sqrt(2 - 2 * min_cosine)
        width = RELATIVE_WIDTH * max_distance
        false_positive_rate = FALSE_POSITIVES_PER_BUCKET / max(n_vectors, 1)
        n_projections = max(
            2,
            math.ceil(
                math.log(
                    false_positive_rate, collision_probability(math.sqrt(2), width)
                )
            ),
        )
        table_miss_prob = (
            1 - collision_probability(max_distance, width) ** n_projections
        )
        n_tables = math.ceil(
            math.log((1 - recall) * (1 - SIGN_FILTER_MISS_FRACTION), table_miss_prob)
        )

        flip_prob = math.acos(min_cosine) / math.pi
        flip_cdf = accumulate(
            math.comb(N_SIGN_BITS, n)
            * flip_prob**n
            * (1 - flip_prob) ** (N_SIGN_BITS - n)
            for n in range(N_SIGN_BITS)
        )
        max_flips = sum(
            1 - prob > (1 - recall) * SIGN_FILTER_MISS_FRACTION for prob in flip_cdf
        )
        return cls(n_tables, n_projections, width, max_flips, seed)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket id in each table."""
        directions, offsets, multipliers = self._draw(unit_vectors.shape[1])
        projections = (
            np.rint(unit_vectors * GRID) @ directions[:, N_SIGN_BITS:] / GRID**2
        )
        bins = np.floor((projections + offsets) / self.width).astype(np.int64)
        return (
            (bins * multipliers)
            .reshape(len(unit_vectors), self.n_tables, -1)
            .sum(axis=2)
        )

    def signs(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the sign bits of each unit vector's random projections, packed into 64-bit words."""
        directions, _, _ = self._draw(unit_vectors.shape[1])
        return np.packbits(
            np.rint(unit_vectors * GRID) @ directions[:, :N_SIGN_BITS] > 0, axis=1
        ).view(np.int64)

    def _draw(self, n_dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if n_dims not in self._drawn:
            rng = np.random.default_rng([self.seed, n_dims])
            total_projections = self.n_tables * self.n_projections
            self._drawn[n_dims] = (
                np.rint(
                    rng.standard_normal((n_dims, N_SIGN_BITS + total_projections))
                    * GRID
                ),
                rng.uniform(0, self.width, total_projections),
                rng.integers(1 << 63, size=total_projections) | 1,
            )
        return self._drawn[n_dims]
