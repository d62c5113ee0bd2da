"""Clusters of whole-number vectors around centroids.

The search for the nearest centroid works on Walsh-Hadamard coefficients,
which are exact for whole numbers and keep squared distances (times the number
of components). Coefficients are compared coarse to fine, that is by how
often their pattern changes sign. The distance so far only grows, so a centroid
is out as soon as it exceeds the whole distance of another; the few that
remain are compared on every coefficient.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpulse.sources.state import stored

#: Components must be smaller than this in size, so that all sums fit 64 bits.
LIMIT = 2**24


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, those with fewest sign changes first; the row length is a power of 2."""
    rows, size = vectors.shape
    out, half = vectors.astype(np.int64), 1
    while half < size:
        pairs = out.reshape(rows, size // (2 * half), 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
        half *= 2
    return out[:, coarse_to_fine(size)]


def coarse_to_fine(size: int) -> np.ndarray:
    """Places of the coefficients in ascending order of their pattern's sign changes."""
    place = np.arange(size)
    odd = np.bitwise_count(place[:, None] & place) & 1
    return np.argsort((odd[:, 1:] != odd[:, :-1]).sum(1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each vector's nearest centroid (the first of equally near ones), and the squared distance."""
    size = vectors.shape[1]
    fine, centres = transform(vectors), transform(centroids)
    vector, centroid = (a.ravel() for a in np.indices((len(vectors), len(centroids))))
    so_far, done = np.zeros(len(vector), np.int64), 0
    bound = None
    while done < size:
        upto = min(size, 2 * done or 4)
        step = fine[vector, done:upto] - centres[centroid, done:upto]
        so_far += (step * step).sum(1)
        done = upto
        if bound is None:
            # The centroid that looks nearest so far gives a whole distance to beat.
            guess = fine - centres[so_far.reshape(len(vectors), -1).argmin(1)]
            bound = (guess * guess).sum(1)
        stays = so_far <= bound[vector]
        vector, centroid, so_far = vector[stays], centroid[stays], so_far[stays]
    order = np.lexsort((centroid, so_far, vector))
    first = order[np.searchsorted(vector[order], np.arange(len(vectors)))]
    return centroid[first], so_far[first] // size


def _batches(batches: Iterator[pd.DataFrame], centroids: np.ndarray) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """Each batch with its vectors, their centroids and distances."""
    for batch in batches:
        if len(batch):
            vectors = np.stack(batch["vector"].to_numpy())
            if np.abs(vectors).max() >= LIMIT:
                raise ValueError(f"vector components must be smaller than {LIMIT}")
            yield batch, vectors, *nearest(vectors, centroids)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the mean of their vectors, rounded down; those without vectors stay."""
    k, size = centroids.shape

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((k, size + 1), np.int64)
        for _, rows, cluster, _ in _batches(batches, centroids):
            np.add.at(sums, cluster, np.pad(rows, ((0, 0), (0, 1)), constant_values=1))
        cluster, place = np.indices(sums.shape)
        yield pd.DataFrame({"cluster": cluster.ravel(), "place": place.ravel(), "total": sums.ravel()})

    sums = np.zeros((k, size + 1), np.int64)
    totals = vectors.mapInPandas(total, "cluster int, place int, total long").groupBy("cluster", "place").agg(F.sum("total"))
    for cluster, place, value in totals.collect():
        sums[cluster, place] = value
    count = sums[:, size:]
    return np.where(count > 0, sums[:, :size] // np.maximum(count, 1), centroids)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assign every vector to one of ``k`` clusters after ``rounds`` rounds of moving their centroids.

    ``vectors`` has vec_id and vector, an array of whole numbers, all of the
    same length, a power of 2; no component is null. The first centroids are
    the k vectors whose seed and id hash lowest. Returns vec_id, cluster (from
    0), distance (squared), cluster_inertia and inertia (distances summed over
    the cluster and over all), and centroid_sha256, the hash of the centroid's
    components as text. Repeated rows count as often as they occur, fewer
    than k rows make fewer clusters, equal vectors may give equal centroids of
    which the first gets them all, and an empty table gives an empty result.
    """
    vectors = stored(vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector")), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r.vector for r in vectors.orderBy(order, "vector").limit(k).collect()], np.int64)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, _, cluster, distance in _batches(batches, centroids):
            yield pd.DataFrame({"vec_id": batch["vec_id"], "cluster": cluster, "distance": distance})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    assigned = stored(vectors.mapInPandas(assign, f"vec_id {kind}, cluster int, distance long"), "assigned-vectors")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    name = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    about = vectors.sparkSession.createDataFrame(
        [(c, own, sum(inertia.values()), name(c)) for c, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
