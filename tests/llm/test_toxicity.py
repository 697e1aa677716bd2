"""Held-out accuracy, calibration and odd rows of the toxicity classifier."""

from __future__ import annotations

import os

import numpy as np

from gridpanel.llm import languages, toxicity


def test_documents_not_learned_from(spark, sf01):
    folder = os.path.join(os.path.dirname(sf01), "sf0.1")  # the smaller tables label too few toxic documents
    got = toxicity.toxicity_scores(spark, folder)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = got.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    truth, said = np.array([r.toxic for r in rows]), np.array([r.predicted for r in rows])
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= toxicity.THRESHOLD) for r in rows)
    assert (truth == said).mean() > 0.96 and said[truth == 1].mean() > 0.7


def test_long_texts_are_scored_whole(monkeypatch):
    model = toxicity.Classifier()
    text = "calm words only " * 300 + "awful " + "calm words only " * 300
    monkeypatch.setattr(toxicity, "PART_WORDS", 1 << 20)
    whole = model.log_odds(text)
    monkeypatch.setattr(toxicity, "PART_WORDS", 50)
    assert np.isclose(model.log_odds(text), whole)


def test_calibration_puts_each_languages_threshold_at_the_same_score():
    model, odds = toxicity.Classifier(), np.array([-1.0, 0.0, 3.0, 4.0] * 10)
    labels = np.array([0.0, 0.0, 1.0, 1.0] * 10)
    shifted = np.concatenate([odds, odds - 5])
    model.calibrate(shifted, np.tile(labels, 2), ["p"] * 40 + ["q"] * 40)
    assert ((model.score(shifted, ["p"] * 40 + ["q"] * 40) >= toxicity.THRESHOLD) == np.tile(labels, 2)).all()


def test_odd_rows_and_no_labels(spark, odd_documents):
    none = spark.createDataFrame([(None, 1), (2, None)], "doc_id long, toxic int")
    model, spoken = toxicity.trained_models(odd_documents.withColumn("lang", odd_documents["row"]), none)
    rows = toxicity.score_toxicity(odd_documents, model, spoken).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.found.score <= 1 for r in rows)
    assert isinstance(spoken, languages.LanguageModel)


def test_every_labelled_document_counts(spark, monkeypatch):
    """Made-up texts: one is far longer than the others, and each toxic one has a word of its own."""
    texts = [f"calm words number{i} " + ("vile " if i % 2 else "kind ") * (30_000 if i == 1 else 1) + f"own{i}" for i in range(6000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) AS toxic")
    counted = []
    count = toxicity.count_uses
    monkeypatch.setattr(toxicity, "count_uses", lambda rows: counted.append((rows.count(), count(rows))) or counted[0][1])
    monkeypatch.setattr(toxicity, "SHARE_BYTES", 1 << 16)  # several shares
    calibrated = []
    calibrate = toxicity.Classifier.calibrate
    monkeypatch.setattr(toxicity.Classifier, "calibrate", lambda self, odds, toxic, names, counts: (
        calibrated.append(counts.sum()), calibrate(self, odds, toxic, names, counts)))
    spoken = languages.fit([("en", "calm", 1)], {"calm": 0})
    model = toxicity.train(docs, labels, spoken)
    seen, uses = counted[0]
    assert seen + calibrated[0] == 6000 and seen > 4500
    assert uses[1, model.places("calm")[0, 0]] >= seen
    said = model.score(np.array([model.log_odds(f"calm words {w}") for w in ("vile", "kind")]), ["en", "en"])
    assert said[0] >= toxicity.THRESHOLD > said[1]
