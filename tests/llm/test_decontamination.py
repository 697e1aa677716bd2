"""Benchmark passages against a brute-force search over every word position."""

from __future__ import annotations

import hashlib
import random
import re

from gridpanel.llm import decontamination as dec


def brute(text, items, window=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, ids = split(text), set(), set()
    for item, body in items:
        w = split(body)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == w[i:i + size]:
                    hit |= set(range(j, j + size))
                    ids.add(str(item))
    return len(own), sorted(hit), sorted(ids)


def cases():
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["a", "B", "c", "dé", "e-f", "9", "ÉÉ"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 3, 10, 14, 30]) or 0)) for i in range(2, 14)] + [(20, None), (2, "a B c")]
    docs = [(i, text(rng.randrange(0, 60))) for i in range(40)] + [(40, None), (41, items[3][1] + "! " + (items[4][1] or ""))]
    return docs, items


def test_matches_brute_force_in_one_and_in_several_passes(spark):
    docs, items = cases()
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 60):
        got = {r.row.doc_id: r.found for r in dec.find_passages(d, b, pass_bytes=size).collect()}
        for i, text in docs:
            n, hit, ids = brute(text, items)
            assert (got[i].n_words, got[i].hits, got[i].items) == (n, hit, ids), i


def test_job_columns(spark, tmp_path):
    docs, items = cases()
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in dec.benchmark_overlap(spark, str(tmp_path)).collect()}
    for i, text in docs:
        n, hit, ids = brute(text, items)
        want = (n, len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit))
        assert tuple(got[i])[1:] == want


def test_odd_rows_and_empty_tables(spark, odd_documents):
    b = spark.createDataFrame([(1, "plain words HERE")], "item_id long, text string")
    kept = dec.remove_contaminated(odd_documents, b)
    assert kept.columns == odd_documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "4", "5", "7", "None"]
    assert dec.remove_contaminated(odd_documents, b.limit(0)).count() == odd_documents.count()
    assert dec.remove_contaminated(odd_documents.limit(0), b).count() == 0
