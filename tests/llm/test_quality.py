"""The rule ensemble on made-up texts: what it learns, and that its column agrees with its rules."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridpanel.llm.quality import THRESHOLD, best_cut, describe, fit, held_out, learn, quality_scores, score_quality, statistics

WORDS = "the river runs past seven quiet towns and then it meets another older river near a stone bridge".split()


def made_up(count: int) -> list[tuple[int, str, int]]:
    """Invented prose (1), and shouting, symbols and endless repeats (0)."""
    draw, rows = np.random.default_rng(3), []
    for i in range(count):
        words = draw.choice(WORDS, draw.integers(20, 200)).tolist()
        bad = [" ".join(w + "%%%" for w in words), " ".join(words).upper() + "!!", " ".join(words[:1] * len(words)), " | ".join(words)]
        rows.append((i, bad[i // 5 % 4], 0) if i % 5 == 0 else (i, " ".join(words).capitalize() + ".", 1))
    return rows


def test_learns_to_tell_unseen_texts_apart(spark, tmp_path):
    rows = made_up(1500)
    spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([r[::2] for r in rows], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    found = quality_scores(spark, str(tmp_path)).collect()
    label = {r[0]: r[2] for r in rows}
    unseen = [r.predicted == label[r.doc_id] for r in found if r.held_out]
    assert len(found) == 1500 and len(unseen) > 200 and np.mean(unseen) > 0.98
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= THRESHOLD) for r in found)


def test_column_equals_the_rules(spark, odd_documents):
    rows = made_up(400)
    values = np.array([statistics(t.encode()) for _, t, _ in rows])
    model = fit(values, np.array([q for *_, q in rows], float))
    assert model.rules
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    for table in (docs.select("doc_id", "text"), odd_documents.select("doc_id", "text")):
        for row in describe(table).select("row.text", "found", model.column().alias("score")).collect():
            own = np.array([statistics((row.text or "").encode())])
            assert own[0].tolist() == list(row.found)
            odds = model.log_odds(own)[0]
            assert (row.score >= THRESHOLD) == (odds >= model.cut)
            assert row.score == pytest.approx(1 / (1 + np.exp(-(odds - model.cut + np.log(0.3 / 0.7)))), abs=1e-6)


def test_odd_rows_and_columns_pass_through(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (5, 1), (5, 0), (None, 1), (6, None)], "doc_id long, quality int")
    model = learn(odd_documents, labels)
    found = score_quality(odd_documents, model)
    assert found.count() == odd_documents.count() and found.select("row.*").columns == odd_documents.columns
    empty = odd_documents.where("false")
    assert score_quality(empty, learn(empty, labels)).count() == 0
    assert score_quality(odd_documents, learn(odd_documents, labels.where("quality = 1"))).where(f"score < {THRESHOLD}").count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(-5, 5), st.booleans()), min_size=2, max_size=30).filter(lambda r: len({b for _, b in r}) == 2))
def test_cut_is_the_best_of_all(rows):
    odds, labels = np.array([float(o) for o, _ in rows]), np.array([float(b) for _, b in rows])
    right = lambda cut: ((odds >= cut) & (labels == 1)).sum() / labels.sum() + ((odds < cut) & (labels == 0)).sum() / (1 - labels).sum()
    assert right(best_cut(odds, labels)) == pytest.approx(max(right(c) for c in [*odds, 99]))


def test_held_out_is_a_fifth(spark):
    rows = spark.range(5000).select(held_out("id").alias("h")).groupBy("h").count().collect()
    assert 800 < {r.h: r["count"] for r in rows}[True] < 1200
