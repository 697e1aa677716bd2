"""Score the quality of whole texts with a sparse ensemble of rules over their statistics.

Small trees are boosted on labelled texts.  Every path in them is a rule, a conjunction of ranges of a few
statistics.  A logistic model with a lasso penalty keeps the rules that matter and weighs them, and the
result is compiled into one Spark column expression over the statistics.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gridpanel.llm.rows import annotate
from gridpanel.sources.tables import read_table

#: Score from which a text counts as good; the fit moves the best cut here.
THRESHOLD = 0.3
#: Labelled documents, at most, whose statistics the rules are fitted on.
FIT_ROWS = 20_000
TREES, DEPTH, BINS, LEAST = 60, 3, 32, 5
#: Strength of the lasso penalty for each document.
PENALTY = 1e-3

STATISTICS = ("bytes", "words", "word_bytes", "distinct_words", "commonest_word", "wordless", "lines", "repeated_lines",
              "upper", "digits", "symbols", "stops", "non_ascii", "control", "ends_in_symbol")
FOUND = StructType([StructField(name, DoubleType()) for name in STATISTICS])

_BYTES = np.arange(256)
_KINDS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "symbols": np.isin(_BYTES, list(b"\"#$%&()*+-/<=>@[\\]^_`{|}~!")),
    "stops": np.isin(_BYTES, list(b".,;:?")),
    "non_ascii": _BYTES >= 128,
    "control": (_BYTES < 32) & ~np.isin(_BYTES, list(b"\t\n\r")),
}
_SYMBOLS = tuple(bytes([b]) for b in np.flatnonzero(_KINDS["symbols"]))


def statistics(text: bytes) -> list[float]:
    """The values of STATISTICS for a UTF-8 text; shares are 0 where there is nothing to count."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(1, len(text))
    words, lines = text.split(), [line for line in text.split(b"\n") if line]
    uses = Counter(words)
    n = max(1, len(words))
    wordless = sum(c for w, c in uses.items() if w.isascii() and w.upper() == w.lower())
    symbolic = sum(c for w, c in uses.items() if w.endswith(_SYMBOLS))
    return [len(text), len(words), sum(map(len, words)) / n, len(uses) / n, max(uses.values(), default=0) / n, wordless / n,
            len(lines), 1 - len(set(lines)) / max(1, len(lines)), *(float(counts[kind].sum()) / size for kind in _KINDS.values()), symbolic / n]


def describe(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``keep``, by default all) and ``found``, the statistics of every whole text."""
    def start():
        return lambda texts: [pa.array(c, pa.float64()) for c in zip(*[statistics(t or b"") for t in texts])]

    return annotate(docs, text, docs.columns if keep is None else keep, FOUND, start)


@dataclass(frozen=True)
class Rule:
    """Holds where every named statistic lies above its lower and not above its upper bound."""

    ranges: tuple[tuple[int, float, float], ...] = ()

    def within(self, statistic: int, low: float, high: float) -> Rule:
        """This rule with one more bound on a statistic."""
        old = next(((a, b) for s, a, b in self.ranges if s == statistic), (-inf, inf))
        rest = [r for r in self.ranges if r[0] != statistic]
        return Rule(tuple(sorted([*rest, (statistic, max(low, old[0]), min(high, old[1]))])))

    def holds(self, values: np.ndarray) -> np.ndarray:
        marks = np.ones(len(values), bool)
        for s, low, high in self.ranges:
            marks &= (values[:, s] > low) & (values[:, s] <= high)
        return marks

    def column(self, of: str) -> Column:
        condition = F.lit(True)
        for s, low, high in self.ranges:
            value = F.col(of)[STATISTICS[s]]
            condition &= (value > low if low > -inf else F.lit(True)) & (value <= high if high < inf else F.lit(True))
        return condition


def grow(cuts: list[np.ndarray], bins: np.ndarray, errors: np.ndarray, rows: np.ndarray) -> list[tuple[Rule, float]]:
    """All paths of one regression tree on ``errors``, each with the mean error where it ends.

    ``cuts`` are the bounds a statistic may be split at and ``bins`` the number of each value among them.
    """
    paths, level = [], [(Rule(), rows)]
    for _ in range(DEPTH):
        below = []
        for rule, own in level:
            best = (1e-9, 0, 0)
            total, mass = errors[own].sum(), len(own)
            for s, bounds in enumerate(cuts):
                sums = np.cumsum(np.bincount(bins[own, s], errors[own], len(bounds) + 1))[:-1]
                sizes = np.cumsum(np.bincount(bins[own, s], minlength=len(bounds) + 1))[:-1]
                enough = (sizes >= LEAST) & (mass - sizes >= LEAST)
                gain = np.where(enough, sums**2 / np.maximum(sizes, 1) + (total - sums) ** 2 / np.maximum(mass - sizes, 1), 0)
                if len(gain) and gain.max() - total**2 / mass > best[0]:
                    best = (gain.max() - total**2 / mass, s, int(gain.argmax()))
            gain, s, k = best
            if gain <= 1e-9:
                continue
            low = bins[own, s] <= k
            for part, bounds in ((own[low], (-inf, cuts[s][k])), (own[~low], (cuts[s][k], inf))):
                child = rule.within(s, *map(float, bounds))
                paths.append((child, float(errors[part].mean())))
                below.append((child, part))
        level = below
    return paths


def bounds_of(column: np.ndarray) -> np.ndarray:
    """Bounds that cut a statistic's values into about equally many, halfway between neighbouring values."""
    levels = np.unique(column)
    at = np.unique(np.searchsorted(levels, np.quantile(column, np.linspace(0, 1, BINS + 1)[:-1], method="lower")))
    at = at[at < len(levels) - 1]
    return (levels[at] + levels[at + 1]) / 2


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def lasso(features: np.ndarray, labels: np.ndarray, penalty: float = PENALTY, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and constant of a logistic model with an absolute penalty, by accelerated proximal steps."""
    table = np.column_stack([features, np.ones(len(features))])
    rate = 4 * len(table) / max(1e-9, np.linalg.norm(table, 2) ** 2)
    shrink = np.append(np.full(features.shape[1], penalty * rate), 0)
    weights = ahead = np.zeros(table.shape[1])
    for step in range(steps):
        moved = ahead - rate * (table.T @ (_logistic(table @ ahead) - labels)) / len(table)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        ahead, weights = moved + step / (step + 3) * (moved - weights), moved
    return weights[:-1], float(weights[-1])


@dataclass
class RuleEnsemble:
    """Weighted rules, their constant and the log-odds from which a text counts as good."""

    rules: list[tuple[Rule, float]] = field(default_factory=list)
    constant: float = 0.0
    cut: float = 0.0

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        return self.constant + sum((w * rule.holds(values) for rule, w in self.rules), np.zeros(len(values)))

    def column(self, of: str = "found") -> Column:
        """The score, from 0 to 1, as an expression over the statistics in the struct ``of``."""
        odds = F.lit(self.constant - self.cut + log(THRESHOLD / (1 - THRESHOLD)) + 1e-9)
        for rule, weight in self.rules:
            odds += F.when(rule.column(of), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit(values: np.ndarray, labels: np.ndarray) -> RuleEnsemble:
    """Fit the ensemble on one row of statistics for each label; without both labels no rule is kept."""
    if not 0 < labels.sum() < len(labels):
        return RuleEnsemble(cut=0.0 if not len(labels) or labels[0] else 1.0)
    cuts = [bounds_of(column) for column in values.T]
    bins = np.column_stack([np.searchsorted(bounds, column) for bounds, column in zip(cuts, values.T)])
    draw, odds, rules = np.random.default_rng(0), np.full(len(labels), log(labels.mean() / (1 - labels.mean()))), {}
    for _ in range(TREES):
        rows = np.flatnonzero(draw.random(len(labels)) < 0.5)
        paths = grow(cuts, bins, labels - _logistic(odds), rows) if len(rows) else []
        for rule, error in paths:
            rules.setdefault(rule)
            odds += 0.3 * error * rule.holds(values)
    rules = list(rules)
    weights, constant = lasso(np.column_stack([r.holds(values) for r in rules]).astype(float) if rules else np.zeros((len(labels), 0)), labels)
    model = RuleEnsemble([(r, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-6], constant)
    model.cut = best_cut(model.log_odds(values), labels)
    return model


def best_cut(odds: np.ndarray, labels: np.ndarray) -> float:
    """The log-odds that tell both labels apart with the highest mean share of each recognised."""
    levels, where = np.unique(odds, return_inverse=True)
    good, bad = np.bincount(where, labels), np.bincount(where, 1 - labels)
    right = (good.sum() - np.cumsum(good)) / good.sum() + np.cumsum(bad) / bad.sum()
    if right.max() <= 1:
        return float(levels[0])
    k = int(right.argmax())
    return float(levels[k] + levels[k + 1]) / 2


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "quality",
          fit_rows: int = FIT_ROWS) -> RuleEnsemble:
    """Fit on at most ``fit_rows`` labelled documents, chosen by a hash of their id.

    Rows with a null id or label are left out.  Of a repeated id's labels the largest counts.  Only the
    statistics of the chosen texts reach the driver.
    """
    chosen = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg(
        F.max(label).alias("label")).orderBy(F.xxhash64("id"), "id").limit(fit_rows)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    found = describe(rows, keep=["label", "id"]).select("row.label", "row.id", "found.*").toPandas().sort_values(["id", *STATISTICS])
    return fit(found[list(STATISTICS)].to_numpy(float), found["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: RuleEnsemble, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``keep``, by default all) and ``score`` of every whole text, from 0 to 1.

    From ``THRESHOLD`` on a text counts as good.  Null texts are scored like empty ones.
    """
    return describe(docs, text, keep).select("row", model.column().alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that the quality model does not learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How good each document is, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    found = score_quality(docs, learn(docs.where(~held_out()), labels.where(~held_out())), keep=["doc_id"])
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
