"""Score whole texts for toxicity with a convolutional classifier that learns from every labelled document.

A word's embedding is the sum of a hashed row for the word and one for its first letters, so unseen forms
of a known stem still count.  Filters over one, two and three neighbouring words slide along the text, the
strongest response of each filter is kept, and a weighted sum of those gives the log-odds.  Shares of the
documents are learned from side by side and their changes averaged after each pass.  Thresholds are
calibrated for each language, which is itself predicted from the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gridpanel.llm.languages import Judge, LanguageModel, held_out, learn, piece_model_file
from gridpanel.llm.rows import annotate, column
from gridpanel.operators.sizing import checked_broadcast
from gridpanel.session import materialize
from gridpanel.sources.tables import read_table

#: Score from which a text counts as toxic; calibration moves each language's threshold here.
THRESHOLD = 0.3
#: Bytes of encoded words, four for each, that a share of the labelled documents holds on average.
SHARE_BYTES = 8 << 20
#: Score bins for each unit of log-odds in which calibration counts documents.
BINS = 1000
EPOCHS = 3
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
WORD_ROWS, STEM_ROWS, STEM_LETTERS = 1 << 17, 1 << 13, 4
#: Words scored together; the strongest responses of all parts are combined.
PART_WORDS = 1 << 16
#: Words whose places a worker remembers before it starts anew; looking one up again costs little.
REMEMBERED = 100_000

FOUND = StructType([StructField("score", DoubleType())])

_words = re.compile(r"[^\W_]+").findall  # letters and digits of any script


class WordPlaces(dict):
    """Looks up the embedding rows of a word and of its stem, packed into one number."""

    def __missing__(self, word: str) -> int:
        own = xxhash.xxh32_intdigest(word) % WORD_ROWS
        stem = xxhash.xxh32_intdigest(word[:STEM_LETTERS]) % STEM_ROWS
        packed = self[word] = own << 20 | (WORD_ROWS + stem)
        return packed


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Classifier:
    """Hashed embeddings, filters of several widths, max pooling and a logistic output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.rows = rng.normal(0, 0.01, (WORD_ROWS + STEM_ROWS + 1, DIMENSIONS)).astype(np.float32)
        self.rows[-1] = 0  # padding
        self.filters = {w: rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
        for kernel in self.filters.values():
            kernel[:, 0] += 1 / len(kernel)  # every filter starts out reading the first dimension
        self.output = np.full(len(WIDTHS) * FILTERS, 0.1)
        self.bias = 0.0
        self.thresholds: dict[str, float] = {}
        self.known = WordPlaces()

    def places(self, text: str) -> np.ndarray:
        """Embedding rows of each word and of its stem, padded to the widest filter."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words = _words(text.lower())
        packed = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        places = np.full((max(len(words), 1) + max(WIDTHS) - 1, 2), WORD_ROWS + STEM_ROWS)
        places[:len(words), 0], places[:len(words), 1] = packed >> 20, packed & 0xFFFFF
        return places

    def responses(self, places: np.ndarray):
        """(first word, one row per filter with its response at each word) of each part of a text."""
        kernels = np.concatenate([k[j] for k in self.filters.values() for j in range(len(k))], axis=1).T
        for first in range(0, len(places) - max(WIDTHS) + 1, PART_WORDS):
            part = places[first:first + PART_WORDS + max(WIDTHS) - 1]
            terms = kernels @ (self.rows[part[:, 0]] + self.rows[part[:, 1]]).T
            n, row, sums = len(part) - max(WIDTHS) + 1, 0, []
            for width in self.filters:
                slots = range(row, row + width * FILTERS, FILTERS)
                sums.append(sum(terms[slot:slot + FILTERS, j:j + n] for j, slot in enumerate(slots)))
                row += width * FILTERS
            yield first, np.concatenate(sums)

    def strongest(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of every filter and the word at which it starts."""
        top, where = np.full(len(self.output), -np.inf), np.zeros(len(self.output), int)
        for first, found in self.responses(places):
            peak = found.argmax(axis=1)
            value = found[range(len(peak)), peak]
            where, top = np.where(value > top, peak + first, where), np.maximum(value, top)
        return top, where

    def place_odds(self, places: np.ndarray) -> float:
        top = np.max([found.max(axis=1) for _, found in self.responses(places)], axis=0)
        return float(top @ self.output + self.bias)

    def log_odds(self, text: str) -> float:
        return self.place_odds(self.places(text))

    def begin(self, uses: np.ndarray, toxic: int, count: int) -> None:
        """Start the first dimension at each row's smoothed log-odds.

        ``uses`` holds, for each row, the number of toxic documents and of all documents that use it.
        """
        prior = min(max(toxic / count, 0.01), 0.99)
        share = (uses[0] + 5 * prior) / (uses[1] + 5)
        self.bias = float(np.log(prior / (1 - prior)))
        self.rows[:-1, 0] = (np.log(share / (1 - share)) - self.bias)[:-1]

    def descend(self, docs: Iterable[np.ndarray], labels: np.ndarray, rate: float = 0.05) -> None:
        """Descend the logistic loss once along documents given by their places."""
        for places, label in zip(docs, labels):
            values, at = self.strongest(places)
            step = rate * np.clip(_logistic(values @ self.output + self.bias) - label, -1, 1)
            for k, (width, kernel) in enumerate(self.filters.items()):
                slots = slice(k * FILTERS, (k + 1) * FILTERS)
                used = places[at[slots, None] + np.arange(width)]  # filter, word, own row and stem
                vectors = self.rows[used].sum(axis=2)
                change = (step * self.output[slots])[:, None, None]
                cells = used[..., None] * DIMENSIONS + np.arange(DIMENSIONS)
                moves = np.broadcast_to((change * kernel.transpose(2, 0, 1))[:, :, None], cells.shape)
                np.subtract.at(self.rows.reshape(-1), cells.ravel(), moves.ravel().astype(np.float32))
                self.filters[width] = kernel - (change * 0.1 * vectors).transpose(1, 2, 0).astype(np.float32)
            self.rows[-1] = 0
            self.output = self.output - step * 0.1 * values
            self.bias -= step

    def parameters(self) -> np.ndarray:
        """All that is learned, as one table as wide as an embedding: first the embeddings, then the rest."""
        rest = np.concatenate([*(k.ravel() for k in self.filters.values()), self.output, [self.bias]])
        return np.concatenate([self.rows, np.pad(rest, (0, -len(rest) % DIMENSIONS)).reshape(-1, DIMENSIONS)])

    def adopt(self, parameters: np.ndarray) -> None:
        """Take over a table that ``parameters`` gave."""
        self.rows, rest = parameters[:len(self.rows)].astype(np.float32), parameters[len(self.rows):].ravel()
        for width, kernel in self.filters.items():
            self.filters[width], rest = rest[:kernel.size].reshape(kernel.shape).astype(np.float32), rest[kernel.size:]
        self.output, self.bias = rest[:len(self.output)].copy(), float(rest[len(self.output)])

    def calibrate(self, odds: np.ndarray, labels: np.ndarray, languages: list[str], counts: np.ndarray | None = None) -> None:
        """Choose each language's threshold by the best F1; languages with few examples share one.

        With ``counts`` an entry stands for so many documents, of which ``labels`` are toxic.
        """
        groups, counts = np.array(languages, object), np.ones(len(odds)) if counts is None else counts
        for name in ["", *sorted(set(languages))]:
            chosen = groups == name if name else np.ones(len(odds), bool)
            if name and min(labels[chosen].sum(), (counts - labels)[chosen].sum()) < 10:
                continue
            order = np.argsort(-odds[chosen])
            ranked, hits, seen = odds[chosen][order], np.cumsum(labels[chosen][order]), np.cumsum(counts[chosen][order])
            if not len(ranked) or not hits[-1]:
                self.thresholds[name] = 0.0
                continue
            last = np.diff(ranked, append=-np.inf) < 0  # equal odds fall on the same side
            best = int(np.argmax(np.where(last, 2 * hits / (seen + hits[-1]), -1)))
            below = ranked[best + 1] if best + 1 < len(ranked) else ranked[best] - 1
            self.thresholds[name] = float(ranked[best] + below) / 2

    def score(self, odds: np.ndarray, languages: list[str]) -> np.ndarray:
        """Probabilities that reach THRESHOLD exactly where the log-odds reach the language's threshold."""
        shared = self.thresholds.get("", 0.0)
        limits = np.array([self.thresholds.get(name, shared) for name in languages])
        return _logistic(odds - limits + np.log(THRESHOLD / (1 - THRESHOLD)) + 1e-9)


def _unpacked(values: bytes) -> np.ndarray:
    """The places that ``encoded`` packed, own row and stem of each word."""
    packed = np.frombuffer(values, np.uint32).astype(np.int64)
    return np.stack([packed >> 14, WORD_ROWS + (packed & 0x3FFF)], axis=1)


def encoded(rows: DataFrame) -> DataFrame:
    """Adds the ``places`` of each ``text``, four bytes a word, and drops texts that aren't for ``calibration``."""
    def run(batches):
        model = Classifier()
        for batch in batches:
            found = (model.places(value.decode("utf-8", "replace")) for value in batch.column("text").to_pylist())
            packed = [(places[:, 0] << 14 | places[:, 1] - WORD_ROWS).astype(np.uint32).tobytes() for places in found]
            text = pc.if_else(batch.column("calibration"), batch.column("text"), None)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("label", "calibration", "deal")), text, pa.array(packed, pa.binary())],
                                             names=["label", "calibration", "deal", "text", "places"])

    return rows.mapInArrow(run, "label int, calibration boolean, deal long, text binary, places binary")


def count_uses(rows: DataFrame) -> np.ndarray:
    """For each embedding row, how many toxic documents use it and how many documents do."""
    def run(batches):
        uses = np.zeros((2, WORD_ROWS + STEM_ROWS + 1), np.int64)
        for batch in batches:
            for values, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = np.unique(_unpacked(values))
                uses[0, own] += label
                uses[1, own] += 1
        at = np.flatnonzero(uses[1])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(uses[0, at]), pa.array(uses[1, at])], names=["at", "toxic", "n"])

    sums = rows.select("places", "label").mapInArrow(run, "at long, toxic long, n long").groupBy("at").agg(F.sum("toxic"), F.sum("n")).toArrow()
    uses = np.zeros((2, WORD_ROWS + STEM_ROWS + 1))
    uses[:, sums.column(0).to_numpy()] = sums.column(1).to_numpy(), sums.column(2).to_numpy()
    return uses


def learn_once(rows: DataFrame, model: Classifier, shares: int, epoch: int) -> None:
    """One pass over all documents: every share descends from ``model``, which then takes their mean changes.

    An embedding's mean is over the shares that changed it.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model.parameters())
    names = [f"c{k}" for k in range(DIMENSIONS)]

    def run(table: pa.Table) -> pa.Table:
        own, table = Classifier(), table.sort_by("deal")
        own.adopt(shared.value)
        before, order = own.parameters(), np.random.default_rng(epoch).permutation(len(table))
        packed, labels = table.column("places").to_pylist(), table.column("label").to_numpy()
        own.descend((_unpacked(packed[i]) for i in order), labels[order])
        change = own.parameters() - before
        at = np.flatnonzero(change.any(axis=1))
        return pa.table([pa.array(at), *(pa.array(c) for c in change[at].T.astype(float))], names=["at", *names])

    dealt = rows.select("places", "label", "deal", F.pmod("deal", F.lit(shares)).alias("share"))
    changes = dealt.groupBy("share").applyInArrow(run, "at long, " + ", ".join(f"{c} double" for c in names))
    means = changes.groupBy("at").agg(*(F.avg(c) for c in names)).toArrow()
    parameters = shared.value.copy()
    parameters[means.column(0).to_numpy()] += np.stack([means.column(k + 1).to_numpy() for k in range(DIMENSIONS)], axis=1)
    model.adopt(parameters)


def calibrate_all(rows: DataFrame, model: Classifier, languages: LanguageModel) -> None:
    """Set the thresholds of ``model`` from the number of documents in each bin of log-odds and language."""
    shared = rows.sparkSession.sparkContext.broadcast((model, languages))

    def run(batches):
        classifier, judge = shared.value[0], Judge(shared.value[1])
        for batch in batches:
            texts = [value.decode("utf-8", "replace") for value in batch.column(0).to_pylist()]
            bins = [round(BINS * classifier.place_odds(_unpacked(values))) for values in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(judge.predict(texts)[0], pa.string()), pa.array(bins, pa.int64()), batch.column(2)],
                                             names=["lang", "bin", "label"])

    found = rows.select("text", "places", "label").mapInArrow(run, "lang string, bin long, label int")
    bins = found.groupBy("lang", "bin").agg(F.sum("label"), F.count("*")).toArrow()
    odds, toxic, counts = (bins.column(k).to_numpy().astype(float) for k in (1, 2, 3))
    model.calibrate(odds / BINS, toxic, bins.column(0).to_pylist(), counts)


def train(docs: DataFrame, labels: DataFrame, languages: LanguageModel, text: str = "text", doc_id: str = "doc_id",
          label: str = "toxic", epochs: int = EPOCHS) -> Classifier:
    """Fit a classifier on every labelled document, however many and however long.

    Rows with a null id, text or label are left out.  Of a repeated id's labels the largest counts.
    A fifth of the documents is held back from the descent and calibrates the thresholds.
    """
    marks = labels.select(column(doc_id).alias("id"), column(label).alias("label")).dropna().groupBy("id").agg(
        F.max("label").cast("int").alias("label"))
    texts = docs.select(column(doc_id).alias("id"), column(text).alias("text")).dropna()
    rows = materialize(encoded(texts.join(checked_broadcast(marks), "id").select(
        "label", (F.pmod(F.xxhash64("text"), F.lit(5)) == 4).alias("calibration"), F.xxhash64("id", "text").alias("deal"), F.col("text").cast("binary"))), "toxicity_labels")
    seen, model = rows.where("not calibration"), Classifier()
    count, toxic, size = seen.agg(F.count("*"), F.sum("label"), F.sum(F.length("places"))).first()
    if count:
        model.begin(count_uses(seen), toxic, count)
        for epoch in range(epochs):
            learn_once(seen, model, -(-size // SHARE_BYTES), epoch)
        calibrate_all(rows.where("calibration"), model, languages)
    return model


def score_toxicity(docs: DataFrame, model: Classifier, languages: LanguageModel, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Score every whole text from 0 to 1; from ``THRESHOLD`` on it counts as toxic.

    Returns ``row`` (the columns ``keep``, by default all) and ``found.score``.  Null and empty texts and
    those without letters or digits get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, languages))

    def start():
        classifier, judge = shared.value[0], Judge(shared.value[1])

        def work(texts):
            plain = [(t or b"").decode("utf-8", "replace") for t in texts]
            odds = np.array([classifier.log_odds(t) for t in plain])
            return [pa.array(classifier.score(odds, judge.predict(plain)[0]), pa.float64())]

        return work

    return annotate(docs, text, docs.columns if keep is None else keep, FOUND, start)


def trained_models(docs: DataFrame, labels: DataFrame) -> tuple[Classifier, LanguageModel]:
    """A classifier and a language model that learn only from documents that are not held out."""
    seen = docs.where(~held_out())
    languages = learn(seen, piece_model_file())
    return train(seen, labels.where(~held_out()), languages), languages


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic each document is, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    found = score_toxicity(docs, *trained_models(docs, read_table(spark, sf_dir, "labels")), keep=["doc_id"])
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "found.score",
                        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"))
