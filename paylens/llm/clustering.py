"""Clustering vectors around centroids, in exact integers.

A vector's nearest centroid is searched outward from the vector's own mean, over
the centroids sorted by theirs.  The gap between two means, and that between
two standard deviations, bound the distance from below.  So the search ends at
the first centroid whose mean is too far off, and skips those whose deviation
is; only for the others is the distance worked out."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import stored

SCALE = 64
# Beyond this, squared distances of 64 components no longer fit a long.
LARGEST = 1 << 27
LONGEST = (1 << 63) - 1
ROWS_AT_ONCE = 8192


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with every component x as floor(scale * x).

    Only vectors of ``dimensions`` finite components take part, each less than
    ``LARGEST`` in size after scaling."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    fit = F.forall("scaled", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    rows = vectors.select("vec_id", scaled.alias("scaled")).where((F.size("scaled") == dimensions) & fit)
    return rows.select("vec_id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector"))


def mean_and_deviation(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's mean and standard deviation, times the root of its length, and
    its norm.  Their gaps are then in the measure of the distance."""
    values, size = vectors.astype(float), vectors.shape[1]
    means = values.sum(1) / np.sqrt(size)
    squares = (values**2).sum(1)
    return means, np.sqrt(np.maximum(squares - means**2, 0)), np.sqrt(squares)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smallest of equal ones), and
    the squared distance."""
    of_centroids = mean_and_deviation(centroids)
    by_mean = np.argsort(of_centroids[0], kind="stable")
    means, deviations, norms = (values[by_mean] for values in of_centroids)
    own_means, own_deviations, own_norms = mean_and_deviation(vectors)
    right = np.searchsorted(means, own_means)
    left = right - 1
    found = np.full(len(vectors), len(centroids))
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    # Means outside the sorted ones are never reached before those inside.
    edges = np.concatenate([means, [np.inf, -np.inf]])
    searching = np.arange(len(vectors))
    for _ in range(len(centroids)):
        own, down, up = own_means[searching], left[searching], right[searching]
        below = own - edges[down] <= edges[up] - own
        at = np.where(below, down, up)
        left[searching] -= below
        right[searching] += ~below
        # Bounds are rounded, so each gap counts for slightly less.
        slack = 1e-7 * (own_norms[searching] + norms[at])
        mean_gap = np.maximum(np.abs(own - means[at]) - slack, 0) ** 2
        within = mean_gap <= best[searching]
        searching, at, slack, mean_gap = searching[within], at[within], slack[within], mean_gap[within]
        deviation_gap = np.maximum(np.abs(own_deviations[searching] - deviations[at]) - slack, 0) ** 2
        close = mean_gap + deviation_gap <= best[searching]
        rows, numbers = searching[close], by_mean[at[close]]
        distances = ((vectors[rows] - centroids[numbers]) ** 2).sum(1)
        better = (distances < best[rows]) | ((distances == best[rows]) & (numbers < found[rows]))
        best[rows[better]], found[rows[better]] = distances[better], numbers[better]
    return found, best


def matrices(batch: pa.RecordBatch, dimensions: int) -> Iterator[tuple[int, np.ndarray]]:
    """The vectors of a batch, some rows at a time, each with its first row's place."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    for at in range(0, len(values), ROWS_AT_ONCE):
        yield at, values[at : at + ROWS_AT_ONCE].astype(np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the floor of its vectors' mean; one without any stays."""
    number, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        sums = np.zeros((number, dimensions + 1), np.int64)
        for batch in batches:
            for _, rows in matrices(batch, dimensions):
                found, _ = nearest(rows, centroids)
                order = np.argsort(found, kind="stable")
                present, starts = np.unique(found[order], return_index=True)
                sums[present, :dimensions] += np.add.reduceat(rows[order], starts)
                sums[:, dimensions] += np.bincount(found, minlength=number)
        cluster, place = np.divmod(np.arange(sums.size), dimensions + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(sums.ravel())], ["cluster", "place", "total"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, place long, total long")
    totals = np.zeros((number, dimensions + 1), np.int64)
    for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
        totals[row["cluster"], row["place"]] = row["total"]
    counts = totals[:, dimensions:]
    return np.where(counts > 0, totals[:, :dimensions] // np.maximum(counts, 1), centroids)


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, dimensions: int = 64) -> DataFrame:
    """Per vector (vec_id, embedding): its cluster, its squared distance from the
    centroid, the sums of these distances over the cluster and over all, and the
    SHA-256 of the centroid's components.

    The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``.  Fewer vectors than ``clusters`` give as many clusters; no
    vectors, or none that take part, give an empty result.  A sum that doesn't
    fit a long is null.  Repeated rows count as often as they come."""
    vectors = stored(integer_vectors(embeddings, dimensions), "integer-vectors")
    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")).cast("binary"), 256)
    start = [row["vector"] for row in vectors.orderBy(drawn, "vector").limit(clusters).collect()]
    centroids = np.array(start, np.int64).reshape(-1, dimensions)
    for _ in range(rounds if start else 0):
        centroids = moved_centroids(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in matrices(batch, dimensions):
                found, distances = nearest(rows, centroids)
                ids = batch.column("vec_id").slice(at, len(rows))
                yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.int32()), pa.array(distances)], ["vec_id", "cluster", "distance"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    assigned = stored(vectors.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clusters")
    sums = {row["cluster"]: row["distance"] for row in assigned.groupBy("cluster").agg(F.try_sum("distance").alias("distance")).collect()}
    overall = None if None in sums.values() or sum(sums.values()) > LONGEST else sum(sums.values())
    # One row for each cluster.
    about = [
        (number, sums[number], overall, hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest())
        for number in sorted(sums)
    ]
    columns = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    described = F.broadcast(assigned.sparkSession.createDataFrame(about, columns))
    return assigned.join(described, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
