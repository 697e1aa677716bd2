"""Forward sums against an enumeration of segmentations, and accuracy on documents not learned from."""

from __future__ import annotations

import numpy as np

from gridpanel.llm import languages as lang


def segmentations(word, vocabulary, chances):
    if not word:
        return 1.0
    return sum(chances[vocabulary.get(word[:k], len(vocabulary))] * segmentations(word[k:], vocabulary, chances)
               for k in range(1, len(word) + 1) if word[:k] in vocabulary or k == 1)


def test_forward_sums_all_segmentations():
    vocabulary = {p: i for i, p in enumerate(["▁", "a", "b", "ab", "ba", "▁a", "▁ab", "aba"])}
    chances = np.random.default_rng(1).dirichlet(np.ones(len(vocabulary) + 1), 2).T
    words = ["a", "abab", "abba", "xab", "b" * lang.WORD_LETTERS]
    got = lang.LanguageModel(vocabulary, ["p", "q"], chances).scores(words)
    for k, word in enumerate(words):
        for j in range(2):
            assert np.isclose(np.exp(got[k, j]), segmentations("▁" + word, vocabulary, chances[:, j]))


def test_expected_uses_match_enumeration():
    vocabulary = {"▁": 0, "a": 1, "aa": 2}
    chances = np.array([[0.4], [0.3], [0.2], [0.1]])
    lattice = lang.Lattice(["aa"], lang.piece_starts(vocabulary), 3)
    uses = lattice.expected(chances, np.array([[10.0]]))[:, 0]
    split, whole = 0.4 * 0.3 * 0.3, 0.4 * 0.2
    share = split / (split + whole)
    assert np.allclose(uses, [10, 20 * share, 10 * (1 - share), 0])


def test_accuracy_on_documents_not_learned_from(spark, sf01):
    got = lang.document_languages(spark, sf01)
    assert got.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = got.join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == 1000
    unseen = [r for r in rows if r.held_out and r.lang]
    assert 200 < len(unseen) < 300
    assert np.mean([r.lang == r.lang_pred for r in unseen]) > 0.97


def test_rare_languages_are_learned(spark, tokenizers_dir):
    rows = [(f"common words number {'x' * (i % 30)} {chr(97 + i % 26)}", "en") for i in range(3000)]
    rows += [("seltene Wörter", "de"), *[("des mots rares", "fr")] * 40]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert lang.learn(docs, lang.piece_model_file(), fit_rows=2).languages == ["de", "en", "fr"]


def test_odd_rows_and_tables(spark, odd_documents, tokenizers_dir):
    model = lang.learn(odd_documents.selectExpr("text", "row as lang"), lang.piece_model_file())
    got = {r.row.doc_id: r.found for r in lang.identify(odd_documents, model).collect()}
    assert got[1].lang_pred == "y" and 0 <= got[1].score <= 1
    assert [tuple(got[i]) for i in (2, 3, 4)] == [("und", 0.0)] * 3
    empty = lang.learn(odd_documents.limit(0).selectExpr("text", "row as lang"), lang.piece_model_file())
    assert {r.found.lang_pred for r in lang.identify(odd_documents, empty).collect()} == {"und"}


def test_many_languages_are_scored_in_small_portions():
    """Two hundred made-up languages, each with a few words of its own."""
    words = [("l%03d" % k, "".join(chr(97 + (k * 7 + j * (k % 5 + 1) + i) % 26) for j in range(6)), 5) for k in range(200) for i in range(4)]
    model = lang.fit(words, {c: n for n, c in enumerate("abcdefghijklmnopqrstuvwxyz▁")})
    own = [w for _, w, _ in words]
    assert all(len(part) * 34 * 200 <= lang.TOGETHER for part in lang.portions(own, 200))
    whole = model.scores(own)
    assert np.allclose(np.concatenate([model.scores(part) for part in lang.portions(own, 200)]), whole)
    names, _ = lang.Judge(model).predict([own[0]])
    assert len(names) == 1 and whole.shape == (800, 200)
