"""Exact top-k search by inner product, pruned with segment statistics from coarse to fine.

A vector cut into segments is described by each segment's mean and its deviation from that mean.  By the
Cauchy-Schwarz inequality, the means' products plus the deviations' products are at least the true inner
product, so a candidate whose bound stays under a query's k-th best score can be dropped unseen.  Few long
segments are tried first, then more short ones, and the survivors are computed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.sources.tables import read_table

#: Queries and candidates that meet in one task.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 8192
#: Candidates compared at once; the best of them raise the bar for the next.
STEP = 1024
SEGMENTS = (1, 4, 16)
#: Doubles hold sums of integer products exactly up to here.
EXACT = 2.0**53


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def profile(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations whose inner product bounds that of the vectors from above."""
    parts = np.array_split(vectors.astype(float), min(segments, max(1, vectors.shape[1])), axis=1)
    means = [p.mean(axis=1) if p.shape[1] else np.zeros(len(p)) for p in parts]
    spread = [np.sqrt(((p - m[:, None]) ** 2).sum(axis=1)) for p, m in zip(parts, means)]
    return np.stack([m * np.sqrt(p.shape[1]) for p, m in zip(parts, means)] + spread, axis=1)


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    largest = np.abs(queries).max(initial=0).astype(float) * np.abs(rows).max(initial=0) * max(1, rows.shape[1])
    if largest < EXACT:
        return (queries.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return queries @ rows.T


def best_rows(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int):
    """(query number, id, score) of each query's ``k`` best rows; ties go to the smaller id."""
    asked, found, scores = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0, np.int64)
    bar = np.full(len(queries), -np.inf)
    coarse_to_fine = [(profile(queries, s), profile(rows, s)) for s in SEGMENTS]
    for first in range(0, len(rows), STEP):
        part = slice(first, first + STEP)
        alive = query_ids[:, None] != ids[part]
        for of_queries, of_rows in coarse_to_fine:
            q, r = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
            bound = of_queries[q] @ of_rows[part][r].T
            alive[np.ix_(q, r)] &= bound + 1e-9 * np.abs(bound) + 1 >= bar[q, None]
        q, r = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        exact = products(queries[q], rows[part][r])
        a, b = np.nonzero(alive[np.ix_(q, r)] & (exact >= bar[q, None]))
        asked, found = np.concatenate([asked, q[a]]), np.concatenate([found, ids[part][r[b]]])
        scores = np.concatenate([scores, exact[a, b]])
        order = np.lexsort((found, -scores, asked))
        asked, found, scores = asked[order], found[order], scores[order]
        rank = np.arange(len(asked)) - np.searchsorted(asked, asked)
        asked, found, scores, rank = (x[rank < k] for x in (asked, found, scores, rank))
        bar[asked[rank == k - 1]] = scores[rank == k - 1]
    return asked, found, scores


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, query_block: int = QUERY_BLOCK,
           candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each of ``queries`` by inner product.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller id, and fewer rows give fewer ranks.  Rows
    with a null id or vector take no part, nor do rows with the query's own id.  Where queries repeat an
    id, the smallest vector asks.  Every block of queries meets every block of candidates in a task of its
    own, and only each meeting's ``k`` best go on.
    """
    named = lambda df: df.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    queries = named(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    vectors = named(vectors)
    size = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(size[1] or 0, asked[1] or 0)
    packs, slices = asked[0] // query_block + 1, size[0] // candidate_block + 1
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = queries.select("*", block(packs).alias("pack"), every(slices).alias("slice"))
    right = vectors.select("*", block(slices).alias("slice"), every(packs).alias("pack"))

    def meet(asking: pa.Table, rows: pa.Table) -> pa.Table:
        query_ids, ids = asking["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        q, found, scores = best_rows(query_ids, matrix(asking["vector"], width), ids, matrix(rows["vector"], width), k)
        return pa.table({"query_id": query_ids[q], "vec_id": found, "score": scores})

    met = left.groupBy("pack", "slice").cogroup(right.groupBy("pack", "slice")).applyInArrow(
        meet, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(vectors: DataFrame, embedding: str = "embedding", scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: every component times ``scale``, rounded down.

    A vector that is null or holds a null or non-finite component becomes null.
    """
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    return vectors.select("vec_id", F.when(finite, whole).alias("vector"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = scaled(read_table(spark, sf_dir, "embeddings"))
    return search(vectors, vectors.where("vec_id % 100 = 0"))
