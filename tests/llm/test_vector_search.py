"""Top-k results against sorting every inner product."""

from __future__ import annotations

import math
import random

from gridpanel.llm import vector_search as vs


def brute(rows, k=10):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in whole:
        if q % 100 == 0:
            scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scored, 1)]
    return sorted(out)


def test_matches_brute_force(spark, tmp_path):
    rng = random.Random(7)
    near = [rng.gauss(0, 1) for _ in range(17)]
    rows = [(i, near if i % 3 == 0 else [rng.gauss(0, 1) for _ in range(17)]) for i in range(700)]
    rows += [(900, None), (1000, [1.0, None] * 8 + [0.0]), (1100, [float("nan")] * 17), (1200, [float("inf")] * 17), (None, near)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    exact = [(r.vec_id, r.embedding) for r in df.collect()]
    want = brute(exact)
    assert sorted(tuple(r) for r in vs.nearest_embeddings(spark, str(tmp_path)).collect()) == want
    vectors = vs.scaled(df)
    parts = vs.search(vectors, vectors.where("vec_id % 100 = 0"), query_block=3, candidate_block=90)
    assert sorted(tuple(r) for r in parts.collect()) == want


def test_few_rows_repeated_queries_and_large_values(spark):
    rows = [(0, [3_000_000_000]), (0, [2_000_000_000]), (1, [1_500_000_001]), (2, [-5])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted(tuple(r) for r in vs.search(df, df.where("vec_id = 0")).collect())
    assert got == [(0, 1, 1, 3_000_000_002_000_000_000), (0, 2, 2, -10_000_000_000)]
    assert vs.search(df.limit(0), df.where("vec_id = 0")).count() == vs.search(df, df.limit(0)).count() == 0
