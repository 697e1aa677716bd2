"""Identify the language of whole texts by unigram piece models summed over all segmentations.

All languages share a fixed public vocabulary of word pieces and differ in the probability of each piece.
A word's probability in a language is the sum over every way to cut it into pieces, which the forward
algorithm finds position by position.  Piece probabilities are fitted by expectation maximisation, where
the backward pass shares each word's count among its segmentations.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from gridpanel.llm.rows import annotate
from gridpanel.sources.tables import read_table

UNKNOWN = "und"
#: Letters scored together; a longer run of letters counts as several words.
WORD_LETTERS = 32
#: Labelled documents of each language, about, that its piece probabilities are fitted on.
FIT_ROWS = 500
FIT_ROUNDS = 3
#: Scores, one for each word and language, that a worker remembers before it starts anew.
REMEMBERED = 1_600_000
#: Probabilities held at once while words are scored: one for each word, letter and language.
TOGETHER = 2_500_000
START_OF_WORD = "▁"

FOUND = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])

_ascii_words = re.compile("[a-z]{1,%d}" % WORD_LETTERS).findall
_all_words = regex.compile(r"\p{L}{1,%d}" % WORD_LETTERS).findall


def words_of(text: str) -> list[str]:
    """The runs of letters of a text, in lower case."""
    text = text.lower()
    return _ascii_words(text) if text.isascii() else _all_words(text)


class Numbered(dict):
    """Numbers words from 0 as they are first looked up."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of the documents that no model of this package learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sample_rows(rows: DataFrame, text: str, group: str, count: int) -> DataFrame:
    """About ``count`` rows of each group, chosen by a hash of their text (all, if there are fewer).

    The text with the lowest hash is always chosen, so no group is left out.
    """
    hashed = rows.withColumn("hash", F.pmod(F.xxhash64(F.lit("sample"), text), F.lit(1 << 40)))
    limits = hashed.groupBy(group).agg(
        F.greatest(F.min("hash"), (F.lit(float(count << 40)) / F.count("*")).cast("long")).alias("limit"))
    return hashed.join(F.broadcast(limits), group).where("hash <= limit").select(*rows.columns)


def piece_vocabulary(model_file: str) -> dict[str, int]:
    """The pieces of a sentencepiece model that hold letters, numbered from 0."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = dict.fromkeys(model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return {p: k for k, p in enumerate(p for p in pieces if p.removeprefix(START_OF_WORD).isalpha() or p == START_OF_WORD)}


def piece_starts(vocabulary: dict[str, int]) -> dict[str, int]:
    """Piece number of every piece, and -1 for beginnings of pieces that are none themselves."""
    starts = {p[:k]: -1 for p in vocabulary for k in range(1, len(p))}
    return starts | vocabulary


def portions(words: list[str], languages: int) -> list[list[str]]:
    """Parts of ``words`` small enough to be scored at once in so many languages."""
    size = max(1, TOGETHER // ((WORD_LETTERS + 2) * max(1, languages)))
    return [words[i:i + size] for i in range(0, len(words), size)]


class Lattice:
    """Every piece of every segmentation of a list of words, ordered by where it ends.

    A letter that is no piece counts as the piece numbered ``unknown``.
    """

    def __init__(self, words: list[str], starts: dict[str, int], unknown: int):
        spans, get = [], starts.get
        add = spans.append
        for k, word in enumerate(words):
            word, place, size = START_OF_WORD + word, k << 32, len(word) + 2
            for start, letter in enumerate(word):
                piece = get(letter)
                add(place + (start + 1 << 52) + (unknown if piece is None or piece < 0 else piece))
                if piece is not None:
                    for end in range(start + 2, size):
                        piece = get(word[start:end])
                        if piece is None:
                            break
                        if piece >= 0:
                            add(place + (end << 52) + piece)
                place += 1 << 24
        table = np.sort(np.array(spans, np.int64))
        self.ends, self.words = table >> 52, table >> 32 & 0xFFFFF
        self.starts, self.pieces = table >> 24 & 0xFF, table & 0xFFFFFF
        self.lengths = np.array([len(w) + 1 for w in words], np.int64)

    def _steps(self):
        cuts = np.flatnonzero(np.diff(self.ends, prepend=0, append=1 << 30))
        return [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Per word, position and language: the summed probability of the pieces up to there."""
        alpha = np.zeros((len(self.lengths), WORD_LETTERS + 2, chances.shape[1]))
        alpha[:, 0] = 1
        for step in self._steps():
            words = self.words[step]
            firsts = np.flatnonzero(np.diff(words, prepend=-1))
            terms = alpha[words, self.starts[step]] * chances[self.pieces[step]]
            alpha[words[firsts], self.ends[step.start]] = np.add.reduceat(terms, firsts, axis=0)
        return alpha

    def totals(self, alpha: np.ndarray) -> np.ndarray:
        return alpha[np.arange(len(self.lengths)), self.lengths]

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in each language, given how often each word occurs there."""
        alpha = self.forward(chances)
        beta = np.zeros_like(alpha)
        beta[np.arange(len(self.lengths)), self.lengths] = counts / self.totals(alpha)
        uses = np.zeros_like(chances)
        for step in reversed(self._steps()):
            words, starts, pieces = self.words[step], self.starts[step], self.pieces[step]
            back = beta[words, self.ends[step]] * chances[pieces]
            np.add.at(beta, (words, starts), back)
            np.add.at(uses, pieces, alpha[words, starts] * back)
        return uses


class LanguageModel:
    """Piece probabilities of each language over a shared vocabulary."""

    def __init__(self, vocabulary: dict[str, int], languages: list[str], chances: np.ndarray):
        self.vocabulary, self.languages, self.chances = vocabulary, languages, chances
        self.starts = piece_starts(vocabulary)
        self.known = Numbered()  # both live as long as the worker that holds the model
        self.table = np.zeros((0, len(languages)))

    def scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        lattice = Lattice(words, self.starts, len(self.vocabulary))
        return np.log(lattice.totals(lattice.forward(self.chances)))


def fit(word_counts: list[tuple[str, str, int]], vocabulary: dict[str, int], rounds: int = FIT_ROUNDS) -> LanguageModel:
    """Fit a model on (language, word, count) rows; one language or none is allowed."""
    languages = sorted({lang for lang, _, _ in word_counts})
    words = sorted({word for _, word, _ in word_counts})
    column, row = {x: i for i, x in enumerate(languages)}, {x: i for i, x in enumerate(words)}
    counts = np.zeros((len(words), len(languages)))
    for lang, word, n in word_counts:
        counts[row[word], column[lang]] += n
    starts = piece_starts(vocabulary)
    lattices = [Lattice(part, starts, len(vocabulary)) for part in portions(words, len(languages))]
    cuts = np.cumsum([len(lattice.lengths) for lattice in lattices])[:-1]
    chances = np.full((len(vocabulary) + 1, len(languages)), 1 / (len(vocabulary) + 1))
    for _ in range(rounds if words else 0):
        uses = np.full_like(chances, 0.01)
        for lattice, own in zip(lattices, np.split(counts, cuts)):
            uses += lattice.expected(chances, own)
        chances = uses / uses.sum(axis=0)
    return LanguageModel(vocabulary, languages, chances)


def learn(rows: DataFrame, model_file: str, text: str = "text", lang: str = "lang", fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Fit a model on about ``fit_rows`` labelled rows of each language; the tasks count their words."""
    labelled = rows.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")

    def count(batches):
        found: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for language, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[language].update(words_of(value))
        rows = [(language, word, n) for language, words in found.items() for word, n in words.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["lang", "word", "n"])

    words = sample_rows(labelled, "text", "lang", fit_rows).mapInArrow(count, "lang string, word string, n long")
    totals = words.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return fit([tuple(r) for r in totals.toLocalIterator()], piece_vocabulary(model_file))


class Judge:
    """Scores whole texts; the model remembers the words met."""

    def __init__(self, model: LanguageModel):
        self.model = model

    def log_odds(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Summed log probabilities per text and language, and the number of words of each text."""
        model = self.model
        if model.table.size > REMEMBERED:
            model.known, model.table = Numbered(), model.table[:0]
        number = model.known.__getitem__
        rows = [np.fromiter(map(number, own), np.int64, len(own)) for own in map(words_of, texts)]
        new = list(islice(model.known, len(model.table), None))
        model.table = np.concatenate([model.table, *map(model.scores, portions(new, len(model.languages)))])
        sums = [model.table[own].sum(axis=0) for own in rows]
        return np.array(sums).reshape(len(texts), -1), np.array([len(own) for own in rows])

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability among the learned ones."""
        if not self.model.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        sums, counts = self.log_odds(texts)
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        best = sums.argmax(axis=1)
        names = [self.model.languages[k] if n else UNKNOWN for k, n in zip(best, counts)]
        return names, np.where(counts > 0, 1 / odds.sum(axis=1), 0.0)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Predict the language of every whole text from its letters alone.

    Returns ``row`` (the columns ``keep``, by default all) and ``found`` with ``lang_pred`` and ``score``,
    the probability of that language among the learned ones.  Texts that are null or hold no letter get
    ``und`` with score 0, as do all texts when the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        judge = Judge(shared.value)

        def work(texts):
            names, scores = judge.predict([(t or b"").decode("utf-8", "replace") for t in texts])
            return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

        return work

    return annotate(docs, text, docs.columns if keep is None else keep, FOUND, start)


def piece_model_file() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    model = learn(docs.where(~held_out()), piece_model_file())
    found = identify(docs, model, keep=["doc_id"])
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "found.lang_pred", "found.score")
