"""Balanced binary codes from iterative quantisation (ITQ; Gong and Lazebnik, 2011), indexed for Hamming search."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from termloom.llm.bucket_links import CODE_BITS

_MAX_COMPONENTS = 128
_ITERATIONS = 25
_N_PROBES = 4000
_MAX_TABLES = 2000


@dataclass(frozen=True)
class HammingIndex:
    """Hyperplanes that map unit vectors to binary codes, and the code substrings used as hash table keys.

    :param substrings: one row of bit positions per hash table.
    :param radius: maximum Hamming distance observed between the codes of two vectors at the similarity threshold.
    """

    centre: np.ndarray
    planes: np.ndarray
    substrings: np.ndarray
    radius: int

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of ``CODE_BITS`` bits."""
        return (unit_vectors - self.centre) @ self.planes > 0

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket id in each hash table. Bucket ids are unique across tables."""
        bit_weights = 1 << np.arange(self.substrings.shape[1])
        return np.column_stack(
            [
                codes[:, positions] @ bit_weights + (i << len(positions))
                for i, positions in enumerate(self.substrings)
            ]
        )


def fit_index(
    sample: np.ndarray, key_bits: int, threshold: float, target_recall: float
) -> HammingIndex:
    """Fit an index on unit vectors, adding hash tables until pairs at cosine ``threshold`` reach ``target_recall``."""
    rng = np.random.default_rng(0)
    # Shrink the mean towards zero so that the centre of a small sample does not fall between near-duplicates.
    centre = sample.sum(0) / (len(sample) + 32)
    centred = sample - centre
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_COMPONENTS:]
    projected = (centred @ components).astype(np.float32)
    rotations = [
        learn_rotation(projected, rng)
        for _ in range(math.ceil(CODE_BITS / components.shape[1]))
    ]
    index = HammingIndex(
        centre,
        components @ np.hstack(rotations)[:, :CODE_BITS],
        np.zeros((0, key_bits), int),
        0,
    )

    probes = sample[rng.integers(len(sample), size=_N_PROBES)]
    flipped_bits = index.bits(probes) != index.bits(
        _perturb_vectors(probes, threshold, rng)
    )
    substrings = []
    unused_substrings = []
    is_recalled = np.zeros(_N_PROBES, bool)
    while is_recalled.mean() < target_recall:
        if len(substrings) == _MAX_TABLES:
            raise ValueError(
                f"{_MAX_TABLES} tables do not reach a recall of {target_recall} at cosine {threshold}"
            )
        # Each permutation of the bit positions is split into disjoint substrings, forming one multi-index.
        unused_substrings = unused_substrings or list(
            rng.permutation(CODE_BITS)[CODE_BITS % key_bits :].reshape(-1, key_bits)
        )
        substrings.append(unused_substrings.pop())
        is_recalled |= ~flipped_bits[:, substrings[-1]].any(1)
    return replace(
        index, substrings=np.array(substrings), radius=int(flipped_bits.sum(1).max())
    )


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn the ITQ rotation by alternating sign quantisation with an orthogonal Procrustes update."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q.astype(
        points.dtype
    )
    for _ in range(iterations):
        codes = np.copysign(1, points @ rotation)
        u, _, vt = np.linalg.svd(points.T @ codes)
        rotation = u @ vt
    return rotation


def _perturb_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return unit vectors at the given cosine to ``vectors``, rotated towards a mix of other samples and noise."""
    directions = rng.permutation(vectors) + rng.normal(size=vectors.shape) / math.sqrt(
        vectors.shape[1]
    )
    directions -= (directions * vectors).sum(1, keepdims=True) * vectors
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + math.sqrt(1 - cosine**2) * directions
