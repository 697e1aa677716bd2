"""Find stretches of text that repeat a few words over and over, and keep one round of each.

The words of many texts are joined in one sequence whose texts share no symbol.  An enhanced suffix array
of it (suffixes in order, their ranks and what neighbours share) gives the branching tandem repeats: if a
group of suffixes shares exactly d words and holds both the suffix at i and that at i + d in different
branches, the d words at i occur twice in a row and the word that follows breaks the pattern.  Checking only
the smaller branch of every split keeps the work near n log n.  Each such square ends a run, which is
rotated to the left for as long as the words agree.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from gridpanel.llm.languages import Numbered
from gridpanel.llm.rows import annotate

#: Words that a run holds at least, and how often it repeats its period.
LEAST_WORDS, LEAST_ROUNDS = 6, 4
#: Neighbouring suffixes compared word by word at once before the rest go one by one in growing blocks.
EARLY_WORDS = 32
#: Suffixes of small branches looked at together.
STEP = 1 << 20

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
FOUND = StructType([StructField("words", LongType()), StructField("runs", ArrayType(RUN)), StructField("kept", StringType())])


def _mixed(symbols: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive symbols."""
    hashes = np.zeros(max(0, len(symbols) - size + 1), np.uint64)
    for k in range(size if len(hashes) else 0):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + symbols[k:k + len(hashes)].astype(np.uint64)
    return hashes


def repeated_places(symbols: np.ndarray, size: int) -> np.ndarray:
    """Which symbols lie in a string of ``size`` symbols that seems to occur again (by its hash)."""
    _, place, uses = np.unique(_mixed(symbols, size), return_inverse=True, return_counts=True)
    steps = np.zeros(len(symbols) + 1, np.int64)
    starts = np.flatnonzero(uses[place] > 1)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    return np.cumsum(steps)[:-1] > 0


def suffix_array(symbols: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that start at ``places`` in order, and the rank of every place (below 0 for others).

    Suffixes are sorted by their first 1, 2, 4, ... symbols, each time only among those still tied.  Symbols
    outside ``places`` must occur once.
    """
    ranks = -1 - np.arange(2 * len(symbols) + 1)  # symbols that occur once, and the end, differ from all others
    order = places[np.argsort(symbols[places], kind="stable")]
    suffixes, slots, key = order.copy(), np.arange(len(order)), symbols[order]
    size = 1
    while len(slots):
        first = np.diff(key, prepend=key[0] - 1) != 0
        ranks[order] = slots[np.maximum.accumulate(np.where(first, np.arange(len(slots)), 0))]
        tied = ~(first & np.append(first[1:], True))
        order, slots = order[tied], slots[tied]
        if not len(order):
            break
        key = (ranks[order] << 32) + ranks[order + size] + len(ranks)
        by_key = np.argsort(key, kind="stable")
        order, key = order[by_key], key[by_key]
        suffixes[slots] = order
        size *= 2
    return suffixes, ranks[:len(symbols)]


def _same(symbols: np.ndarray, a: int, b: int, way: int = 1) -> int:
    """How many symbols agree from ``a`` and ``b`` on (way 1) or before them (way -1); ``a`` is the smaller."""
    shared, block = 0, EARLY_WORDS
    while True:
        size = min(block, len(symbols) - b - shared if way > 0 else a - shared)
        if size <= 0:
            return shared
        p, q = (a + shared, b + shared) if way > 0 else (a - shared - size, b - shared - size)
        differ = np.flatnonzero(symbols[p:p + size] != symbols[q:q + size])
        if len(differ):
            return shared + int(differ[0] if way > 0 else size - 1 - differ[-1])
        shared, block = shared + size, block * 2


def shared_lengths(symbols: np.ndarray, suffixes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in order.

    Only suffixes whose preceding symbol differs from that of their neighbour are compared; the next suffix
    in the text shares one symbol less, and so on.
    """
    places = np.sort(suffixes)
    slots = ranks[places]
    neighbours = np.where(slots > 0, suffixes[slots - 1], -1)
    before = np.append(symbols, -2)
    fresh = (neighbours < 0) | (before[places - 1] != before[neighbours - 1]) | (places == 0) | (neighbours == 0)
    fresh |= np.diff(places, prepend=-2) != 1
    ended = np.append(symbols, -1)
    shared, open_ = np.zeros(len(places), np.int64), np.flatnonzero(fresh & (neighbours >= 0))
    for k in range(EARLY_WORDS):
        open_ = open_[ended[places[open_] + k] == ended[neighbours[open_] + k]]
        shared[open_] += 1
    for k in open_.tolist():
        a, b = sorted((int(places[k]), int(neighbours[k])))
        shared[k] += _same(symbols, a + EARLY_WORDS, b + EARLY_WORDS)
    last = np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))
    lengths = np.zeros(len(places), np.int64)
    lengths[slots] = np.maximum(shared[last] - (places - places[last]), 0)
    return lengths


def splits(lengths: np.ndarray) -> np.ndarray:
    """(first slot, split, end, shared symbols) of every split of the suffixes in order into two branches.

    All suffixes of a row share that many symbols; those from the split on differ in the next from those before.
    """
    found, open_, start = [], [], 0
    for slot, length in enumerate([*lengths.tolist(), 0]):
        while open_ and open_[-1][2] >= length:
            first, split, shared = open_.pop()
            found.append((first, split, slot, shared))
        if length:
            open_.append((open_[-1][1] if open_ else start, slot, length))
        else:
            start = slot
    return np.array(found, np.int64).reshape(-1, 4)


def squares(suffixes: np.ndarray, ranks: np.ndarray, found: np.ndarray):
    """(start, period) arrays of the strings that occur twice in a row and are followed by a break in the pattern."""
    first, split, end, period = found.T
    left = split - first <= end - split
    low, high = np.where(left, first, split), np.where(left, split, end)
    other_low, other_high = np.where(left, split, first), np.where(left, end, split)
    groups = np.cumsum(high - low) // STEP
    for part in np.split(np.arange(len(found)), np.flatnonzero(np.diff(groups)) + 1):
        sizes = (high - low)[part]
        row = np.repeat(part, sizes)
        here = suffixes[np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[row]]
        for step in (period[row], -period[row]):
            there = here + step
            inside = (there >= 0) & (there < len(ranks))
            rank = ranks[np.where(inside, there, 0)]
            paired = inside & (rank >= other_low[row]) & (rank < other_high[row])
            yield np.minimum(here, there)[paired], period[row][paired]


def runs_of(symbols: np.ndarray, least: int = LEAST_WORDS, rounds: int = LEAST_ROUNDS) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run of at least ``least`` symbols and ``rounds`` periods, by start.

    A run is a stretch that no neighbouring symbol extends with the same period.  ``rounds`` is at least 2.
    """
    # All but one period of a run occurs a period later again, so symbols outside such strings can stand apart.
    again = repeated_places(symbols, min(max(least, rounds * q) - q for q in range(1, least + 1)))
    places = np.flatnonzero(again)
    if not len(places):
        return []
    symbols = np.where(again, symbols, symbols.max() + 1 + np.arange(len(symbols)))
    suffixes, ranks = suffix_array(symbols, places)
    branches = splits(shared_lengths(symbols, suffixes, ranks))
    branches = branches[branches[:, 2] - branches[:, 0] >= rounds]  # every round of a run begins a suffix
    ends = defaultdict(set)
    for start, period in squares(suffixes, ranks, branches):
        early = start - (rounds - 2) * period
        likely = early >= 0
        likely &= symbols[np.where(likely, early, 0)] == symbols[np.where(likely, early + period, 0)]
        for end, p in zip((start + 2 * period)[likely].tolist(), period[likely].tolist()):
            ends[end].add(p)
    found = []
    for end, periods in ends.items():
        own: list[tuple[int, int]] = []
        for period in sorted(periods):
            square = end - 2 * period
            if any(start <= square and period % shorter == 0 for start, shorter in own):
                continue  # several rounds of a run found already
            start = square - _same(symbols, square, square + period, -1)
            if end - start >= max(least, rounds * period):
                own.append((start, period))
        found += [(start, end - start, period) for start, period in own]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(texts: list[bytes | None], least: int = LEAST_WORDS, rounds: int = LEAST_ROUNDS) -> list[tuple[int, list[dict], bytes]]:
    """Number of words, runs and remaining words, joined by one space, of each text."""
    split = [(text or b"").split() for text in texts]
    number, firsts = Numbered(), np.cumsum([0, *map(len, split)])
    codes = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, firsts[-1])
    symbols = codes + np.repeat(np.arange(len(split)), np.diff(firsts)) * max(1, len(number))  # texts share no symbol
    runs: dict[int, list[dict]] = defaultdict(list)
    kept = np.ones(len(symbols), bool)
    for start, length, period in runs_of(symbols, least, rounds) if len(symbols) else ():
        text = int(np.searchsorted(firsts, start, "right")) - 1
        runs[text].append({"start": start - int(firsts[text]), "length": length, "period": period})
        kept[start + period:start + length] = False
    rest = [[w for w, keep in zip(words, kept[firsts[k]:]) if keep] if k in runs else words for k, words in enumerate(split)]
    return [(len(words), runs.get(k, []), b" ".join(rest[k])) for k, words in enumerate(split)]


def collapse_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None, least: int = LEAST_WORDS,
                  rounds: int = LEAST_ROUNDS) -> DataFrame:
    """Find every run of repeated words in each whole text and keep its first period only.

    Words are what ASCII white space separates.  Returns ``row`` (the columns ``keep``, by default all) and
    ``found`` with the number of ``words``, the ``runs`` (``start`` and ``length`` in words, and ``period``)
    by start and period, and ``kept``, the remaining words joined by one space.  Null and blank texts have no
    words, no runs and an empty rest.
    """
    def start():
        def work(texts):
            found = list(zip(*collapse(texts, least, rounds))) or [(), (), ()]
            kinds = pa.int64(), pa.list_(pa.struct([(name, pa.int64()) for name in RUN.fieldNames()])), pa.string()
            return [pa.array(column, kind) for column, kind in zip(found, kinds)]

        return work

    return annotate(docs, text, docs.columns if keep is None else keep, FOUND, start)


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that of the smallest period.
    """
    found = collapse_runs(docs, keep=["doc_id"])
    longest = F.array_max(F.transform("found.runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("often"))))
    lines = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "row.doc_id", F.size("found.runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("found.kept").cast("binary"), 256).alias("collapsed_sha256")).selectExpr(
        "doc_id", "n_runs", "-longest.before AS start", "longest.length AS length", "-longest.often AS period",
        "1000 * longest.length div -longest.often AS exponent_milli", "runs_sha256", "collapsed_sha256")
