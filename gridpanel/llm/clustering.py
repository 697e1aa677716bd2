"""Cluster integer vectors around centroids, finding each vector's nearest one by equal-average equal-variance search.

Centroids are sorted by the mean of their components.  The search for a vector starts at its own mean and
moves outward.  With d components, means m and lengths v of what is left after taking the mean away, the
squared distance of x and c is at least d(m_x - m_c)^2 + (v_x - v_c)^2.  The first term alone ends the
search once it exceeds the best distance so far, both together pass over single centroids, and only the
remaining ones are compared component by component, in whole numbers.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.session import materialize
from gridpanel.sources.tables import read_table

#: Components beyond this bound, either way, count as the bound, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Vectors searched together.
STEP = 1 << 14


class Centroids:
    """Centroids ordered by their sums of components, ready to be searched."""

    def __init__(self, centres: np.ndarray):
        sums = centres.sum(axis=1)
        self.numbers = np.argsort(sums, kind="stable")
        self.centres, self.sums = centres[self.numbers], sums[self.numbers]
        self.spread = spread(self.centres)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
        count, width = len(self.sums), max(1, vectors.shape[1])
        sums, spreads = vectors.sum(axis=1), spread(vectors)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        best, number = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), count)
        searching = np.arange(len(vectors))
        while len(searching):
            up, down = above[searching], below[searching]
            gap_up = np.where(up < count, self.sums[np.minimum(up, count - 1)] - sums[searching], np.inf)
            gap_down = np.where(down >= 0, sums[searching] - self.sums[np.maximum(down, 0)], np.inf)
            upward = gap_up <= gap_down
            here, by_mean = np.where(upward, up, down), np.minimum(gap_up, gap_down) ** 2 / width
            limit = best[searching] * (1 + 1e-9) + 1  # room for rounding
            open_ = by_mean <= limit  # all others lie farther from the vector's mean
            searching, here, upward = searching[open_], here[open_], upward[open_]
            above[searching[upward]] += 1
            below[searching[~upward]] -= 1
            close = by_mean[open_] + (spreads[searching] - self.spread[here]) ** 2 <= limit[open_]
            rows, here = searching[close], here[close]
            distance = ((vectors[rows] - self.centres[here]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | (distance == best[rows]) & (self.numbers[here] < number[rows])
            best[rows[better]], number[rows[better]] = distance[better], self.numbers[here[better]]
        return number, best


def spread(vectors: np.ndarray) -> np.ndarray:
    """The length of each vector after its mean is taken from every component."""
    return np.sqrt(((vectors - vectors.mean(axis=1, keepdims=True)) ** 2).sum(axis=1))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.int64)


def scaled(vectors: DataFrame, width: int, scale: int, embedding: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """``vec_id`` and ``vector``: every component times ``scale``, rounded down, of the usable vectors.

    Usable are those with exactly ``width`` components, none null or non-finite.
    """
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bounded = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int")
    return vectors.where((F.size(embedding) == width) & finite).select(
        F.col(vec_id).alias("vec_id"), F.transform(embedding, bounded).alias("vector"))


def first_centres(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The ``count`` vectors whose ids have the smallest salted SHA-256, in that order (all, if there are fewer).

    Rows without an id come last; rows that share an id are ordered by their components.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(count).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def moved_centres(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of the vectors nearest to it, rounded down; unused centroids stay.

    Each task sends one row of sums for every centroid it used, so little is shuffled.
    """
    width = centres.shape[1]

    def add(batches):
        search, counts, totals = Centroids(centres), np.zeros(len(centres), np.int64), np.zeros_like(centres)
        for batch in batches:
            for first in range(0, batch.num_rows, STEP):
                part = _matrix(batch.column(0).slice(first, STEP))
                number, _ = search.nearest(part)
                order = np.argsort(number, kind="stable")
                used, starts = np.unique(number[order], return_index=True)
                totals[used] += np.add.reduceat(part[order], starts, axis=0)
                counts[used] += np.diff(starts, append=len(part))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(totals[used].tolist(), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "totals"])

    sums = vectors.select("vector").mapInArrow(add, "cluster long, n long, totals array<long>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("totals", F.lit(i))) for i in range(width)]).alias("totals"))
    moved = centres.copy()
    for row in sums.collect():  # one row for each centroid
        moved[row.cluster] = np.array(row.totals) // row.n
    return moved


def cluster(vectors: DataFrame, count: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to the nearest of ``count`` centroids after ``rounds`` rounds of moving them.

    ``vectors`` has ``vec_id`` and ``vector``, arrays of equally many whole numbers, as :func:`scaled` gives.
    Returns a table of ``vec_id``, ``cluster`` and ``distance`` (squared), with one row for each row of
    ``vectors``, and the final centroids.  Repeated rows count as often as they occur.  Fewer vectors than
    ``count`` give fewer centroids, and an empty table has an empty result.
    """
    centres = first_centres(vectors, count, seed)
    schema = "vec_id long, cluster int, distance long"
    if not len(centres):
        return vectors.sparkSession.createDataFrame([], schema), centres
    for _ in range(rounds):
        centres = moved_centres(vectors, centres)

    def assign(batches):
        search = Centroids(centres)
        for batch in batches:
            for first in range(0, batch.num_rows, STEP):
                part = batch.slice(first, STEP)
                number, distance = search.nearest(_matrix(part.column(1)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(number.astype(np.int32)), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    return vectors.select(F.col("vec_id").cast("long"), "vector").mapInArrow(assign, schema), centres


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 components, with how tight each cluster and the whole are."""
    vectors = materialize(scaled(read_table(spark, sf_dir, "embeddings"), width=64, scale=64), "clustering")
    found, centres = cluster(vectors)
    found = materialize(found, "clustering")
    digests = [(k, sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centres.tolist())]
    tightness = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # a row a centroid
    total = sum(r.cluster_inertia for r in tightness)
    inertia = {r.cluster: r.cluster_inertia for r in tightness}
    centroids = spark.createDataFrame([(k, inertia.get(k, 0), total, digest) for k, digest in digests],
                                      "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(centroids), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
