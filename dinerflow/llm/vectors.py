"""Shared parts of the embedding operators: usable vectors, clustering of a bounded sample,
and lists cut into blocks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000  # vectors that clusters and codebooks are learned from, at most
BLOCK = 2_000  # vectors of a list that one task compares at a time
PAIRS = 50_000  # pairs whose vectors are held at a time


def usable(vector: str) -> Column:
    """Whether a vector has a direction: neither null nor zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, also where squares would leave the range of numbers."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def cosines(a: np.ndarray, row: np.ndarray, b: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The cosines of the pairs a[row], b[column], in double precision.

    Equal vectors give equal results wherever they stand, so ties stay ties.
    """
    a, b = unit_rows(a), unit_rows(b)
    parts = [(a[row[k:k + PAIRS]] * b[column[k:k + PAIRS]]).sum(1) for k in range(0, len(row), PAIRS)]
    return np.clip(np.concatenate([np.zeros(0), *parts]), -1, 1)


def sample_vectors(vectors: DataFrame, column: str = "vector", most: int = SAMPLE) -> np.ndarray:
    """Unit rows of at most `most` distinct vectors, chosen by hash."""
    rows = vectors.select(column).orderBy(F.xxhash64(column)).limit(most).collect()
    return unit_rows(np.array([r[0] for r in rows], np.float64)) if rows else np.zeros((0, 1))


def kmeans(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centers of about k groups of the points."""
    centers = points[np.random.default_rng(3).permutation(len(points))[:k]]
    for _ in range(rounds):
        own = nearest(points, centers)
        sums = np.zeros_like(centers)
        np.add.at(sums, own, points)
        sizes = np.bincount(own, minlength=len(centers))
        centers = (sums / np.maximum(sizes, 1)[:, None])[sizes > 0]
    return centers


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] + (centers**2).sum(1) - 2 * points @ centers.T, 0)


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return squared_distances(points, centers).argmin(1)


def balanced_centers(points: np.ndarray, most: int) -> np.ndarray:
    """Centers of lists that hold at most `most` of the points each: a larger group is
    halved again and again.  Equal points can't be parted and stay one list."""
    groups, done = [points], []
    while groups:
        group = groups.pop()
        centers = kmeans(group, 2) if len(group) > most else group[:1]
        if len(centers) < 2:
            done.append(group.mean(0))
            continue
        # Halves of equal size along the line between the two centers.
        along = group @ (centers[1] - centers[0])
        order = np.argsort(along, kind="stable")
        if along[order[0]] == along[order[-1]]:
            done.append(group.mean(0))
        else:
            groups += [group[order[:len(order) // 2]], group[order[len(order) // 2:]]]
    return np.array(done)
