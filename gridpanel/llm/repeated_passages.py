"""Remove every byte that lies in a long passage which also starts somewhere else in the corpus.

Sorting the suffixes of a whole corpus in one place does not scale, so each window of ``length`` bytes is
first assigned to the k-gram in it whose polynomial hash is smallest.  Equal windows choose the same
k-gram, so only segments of text around equal k-grams need comparing, and segments that are equal as a
whole are settled by their hashes.  The others are ordered by the suffixes that start at their k-gram, and
by the text before it.  The merge sorts compare two suffixes by a binary search over prefix hashes for
their common extension, which the bytes themselves then confirm.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from functools import cmp_to_key
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.session import materialize
from gridpanel.sources.tables import read_table

LENGTH = 200
GRAM = 40
#: Window starts hashed at once; a segment ends where such a part ends.
PART = 1 << 19
PLACE = np.uint64((1 << 20) - 1)
BASE, WORD = 0x9E3779B97F4A7C15, 1 << 64

#: Text of the segments that are ordered together in a task; one k-gram's segments always are.
TOGETHER = 4 << 20

SEGMENT = "gram long, content long, id long, size int, begin int, end int, anchor int, n int, spread array<int>"
RANGE = "id long, size int, first int, last int"


def _powers(base: int, count: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64."""
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class PrefixHashes:
    """Polynomial hashes of all prefixes, from which that of any substring follows."""

    codes = np.random.default_rng(11).integers(1, WORD, 256, np.uint64, endpoint=False)
    up, down = _powers(BASE, PART + LENGTH), _powers(pow(BASE, -1, WORD), PART + LENGTH)

    def __init__(self, text: bytes):
        if len(text) >= len(self.up):
            self.up, self.down = _powers(BASE, len(text)), _powers(pow(BASE, -1, WORD), len(text))
        sums = np.cumsum(self.codes[np.frombuffer(text, np.uint8)] * self.up[: len(text)], dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), sums])

    def grams(self, size: int) -> np.ndarray:
        """Mixed hashes of all substrings of ``size`` bytes."""
        hashes = (self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size]
        hashes ^= hashes >> np.uint64(31)
        return hashes * np.uint64(0xD6E8FEB86659FD93)


def segments(text: bytes, length: int = LENGTH, gram: int = GRAM):
    """(k-gram hash, first window, end of windows, place of the k-gram) of each run of windows that share a k-gram."""
    for start in range(0, len(text) - length + 1, PART):
        part = text[start:start + PART + length - 1]
        hashes = PrefixHashes(part).grams(gram)
        least = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64)
        span, wanted = 1, length - gram + 1
        while span * 2 <= wanted:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        if span < wanted:
            least = np.minimum(least[: len(least) - (wanted - span)], least[wanted - span:])
        chosen = (least & PLACE).astype(np.int64)
        begins = np.flatnonzero(np.diff(chosen, prepend=-1))
        ends = np.append(begins[1:], len(chosen))
        anchors = chosen[begins]
        yield from zip(hashes[anchors].view(np.int64).tolist(), (begins + start).tolist(), (ends + start).tolist(), (anchors + start).tolist())


class Suffixes:
    """Segments of text joined in one buffer, with their k-grams' places, ready to be ordered both ways."""

    def __init__(self, texts: list[bytes], anchors: list[int]):
        self.text = b"".join(texts)
        self.starts = np.cumsum([0, *map(len, texts)]).tolist()
        self.anchors = [s + a for s, a in zip(self.starts, anchors)]
        hashes = PrefixHashes(self.text)
        self.sums = array("Q", hashes.sums.tobytes())
        self.down = array("Q", hashes.down[: len(self.text) + 1].tobytes())

    def after(self, i: int, j: int) -> int:
        """Bytes that two segments share from their k-grams on."""
        return self._common(self.anchors[i], self.anchors[j], min(self.starts[i + 1] - self.anchors[i], self.starts[j + 1] - self.anchors[j]), 1)

    def before(self, i: int, j: int) -> int:
        """Bytes that two segments share before their k-grams."""
        return self._common(self.anchors[i], self.anchors[j], min(self.anchors[i] - self.starts[i], self.anchors[j] - self.starts[j]), -1)

    def _common(self, a: int, b: int, most: int, way: int) -> int:
        text, sums, down = self.text, self.sums, self.down
        least = 0
        while least < most:
            size = (least + most + 1) // 2
            p, q = (a, b) if way > 0 else (a - size, b - size)
            if ((sums[p + size] - sums[p]) * down[p] - (sums[q + size] - sums[q]) * down[q]) % WORD:
                most = size - 1
            else:
                least = size
        p, q = (a, b) if way > 0 else (a - least, b - least)
        if text[p:p + least] != text[q:q + least]:  # the hashes agree by chance
            least = next(k for k in range(least) if text[a + (k if way > 0 else -k - 1)] != text[b + (k if way > 0 else -k - 1)])
        return least

    def ordered(self, rows: list[int], way: int) -> tuple[list[int], list[int]]:
        """``rows`` by the text after (1) or before (-1) their k-grams, and what each shares with the next."""
        common = self.after if way > 0 else self.before
        room = lambda i: self.starts[i + 1] - self.anchors[i] if way > 0 else self.anchors[i] - self.starts[i]

        def compare(i: int, j: int) -> int:
            size = common(i, j)
            if size == min(room(i), room(j)):
                return room(i) - room(j)
            return self.text[self.anchors[i] + (size if way > 0 else -size - 1)] - self.text[self.anchors[j] + (size if way > 0 else -size - 1)]

        order = sorted(rows, key=cmp_to_key(compare))  # a merge sort
        return order, [common(i, j) for i, j in zip(order, order[1:])]


def repeated_windows(texts: list[bytes], anchors: list[int], grams: list[int], length: int = LENGTH) -> list[np.ndarray]:
    """Which windows of each segment another segment around the same k-gram holds as well.

    Two windows at the same distance from the k-gram are equal if they share enough text on both sides,
    that is, if they lie in the same run of both orders.  Equal ``grams`` must be neighbours.
    """
    count = len(texts)
    suffixes = Suffixes(texts, anchors)
    cuts = [0, *(np.flatnonzero(np.diff(grams)) + 1).tolist(), count]
    ranks, shared = np.empty((2, count), np.int64), np.full((2, count), -1)  # nothing is shared between k-grams
    for k, way in enumerate((1, -1)):
        for first, last in zip(cuts, cuts[1:]):
            order, common = suffixes.ordered(list(range(first, last)), way)
            ranks[k, order] = np.arange(first, last)
            shared[k, first + 1:last] = common
    sizes, places = np.array([len(t) - length + 1 for t in texts]), np.array(anchors)
    found = [np.zeros(n, bool) for n in sizes]
    for before in range(int(places.max()) + 1):
        rows = np.flatnonzero((places >= before) & (places - before < sizes))
        if len(rows) < 2:
            continue
        right = np.cumsum(shared[0] < length - before)[ranks[0, rows]]
        left = np.cumsum(shared[1] < before)[ranks[1, rows]]
        _, group, uses = np.unique(right * (count + 1) + left, return_inverse=True, return_counts=True)
        for i in rows[uses[group] > 1]:
            found[i][places[i] - before] = True
    return found


def merged(ranges) -> list[int]:
    """First, last, first, last, ... of sorted [first, last) ranges, joined where they touch."""
    out: list[int] = []
    for first, last in ranges:
        if out and first <= out[-1]:
            out[-1] = max(out[-1], last)
        else:
            out += [first, last]
    return out


def _find_segments(batches, length: int):
    names = [f.split()[0] for f in SEGMENT.split(", ")]
    kinds = [pa.int64()] * 3 + [pa.int32()] * 5 + [pa.list_(pa.int32())]
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text, own = text.as_py() or b"", defaultdict(list)
            for gram, begin, end, anchor in segments(text, length):
                # Equal segments around equal k-grams agree in two independent hashes.
                content = xxhash.xxh3_64_intdigest(text[begin:end + length - 1], anchor - begin) - (1 << 63)
                own[gram, content].append((begin, end, anchor))
            for (gram, content), found in own.items():  # text that repeats itself makes one row, not thousands
                spread = None if len(found) == 1 else merged((b, e + length - 1) for b, e, _ in found)
                rows.append((gram, content, key, len(text), *found[0], len(found), spread))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _cut_segments(batches, length: int):
    """The text of the segments listed with each document."""
    for batch in batches:
        rows = [(s["gram"], s["n"], key, size, s["begin"], s["anchor"] - s["begin"], text[s["begin"]:s["end"] + length - 1])
                for key, size, listed, text in zip(*[c.to_pylist() for c in batch.columns]) for s in listed]
        if rows:
            kinds = [pa.int64()] * 3 + [pa.int32()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["gram", "n", "id", "size", "begin", "anchor", "text"])


def _compare(batches, length: int):
    """Byte ranges of the windows that segments around the same k-gram share; rows come ordered by k-gram."""
    def ranges(rows):
        columns = [[r[c] for r in rows] for c in ("text", "anchor", "gram")]
        for row, marks in zip(rows, repeated_windows(*columns, length)):
            if row["n"] == 1:  # segments that occur again are settled already
                for a, b in np.flatnonzero(np.diff(marks, prepend=False, append=False)).reshape(-1, 2).tolist():
                    yield row["id"], row["size"], row["begin"] + a, row["begin"] + b + length - 1

    def packed(rows):
        kinds = [pa.int64()] + [pa.int32()] * 3
        found = list(zip(*ranges(rows))) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(found, kinds)], names=["id", "size", "first", "last"])

    held, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if size > TOGETHER and row["gram"] != held[-1]["gram"]:
                yield packed(held)
                held, size = [], 0
            held.append(row)
            size += len(row["text"])
    if held:
        yield packed(held)


def _remains(text: bytes, ranges: list[dict] | None) -> tuple[int, int, bytes]:
    """Bytes removed, number of removed runs and what is left, given ranges that may overlap."""
    gone = merged(sorted(map(itemgetter("first", "last"), ranges or [])))
    rest = b"".join(text[a:b] for a, b in zip([0, *gone[1::2]], [*gone[::2], len(text)]))
    return len(text) - len(rest), len(gone) // 2, rest


def remove_passages(docs: DataFrame, text: str = "text", keep: list[str] | None = None, length: int = LENGTH) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts elsewhere, in any document.

    Returns ``row`` (the columns ``keep``, by default all), ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``rest``, the remaining bytes, which may end inside a character.  Strings are judged
    on the whole input, so all copies of a passage go.  Null texts count as empty, and texts shorter than
    ``length`` lose nothing.  Rows of equal text share their result.
    """
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = docs.select(F.struct(*(docs.columns if keep is None else keep)).alias("row"), body.alias("text"))
    texts = rows.select(F.xxhash64("text").alias("id"), F.length("text").alias("size"), "row", "text")
    every = texts.select("id", "text").mapInArrow(lambda b: _find_segments(b, length), SEGMENT)
    grams = every.groupBy("gram").agg(F.sum("n").alias("uses"), (F.min("content") != F.max("content")).alias("mixed"))
    several = materialize(every.join(grams.where("uses > 1").drop("uses"), "gram"), "repeated_passages")
    kinds = several.groupBy("gram", "content", "mixed").agg(
        F.sum("n").alias("n"), F.min(F.struct("id", "size", "begin", "end", "anchor")).alias("s"))
    spread = F.coalesce("spread", F.array("begin", F.col("end") + (length - 1)))
    whole = several.join(kinds.where("n > 1").select("gram", "content"), ["gram", "content"]).select(
        "id", "size", spread.alias("spread")).select("id", "size", "spread", F.explode(F.sequence(
            F.lit(0), F.size("spread") - 1, F.lit(2))).alias("k")).select(
        "id", "size", F.get("spread", F.col("k")).alias("first"), F.get("spread", F.col("k") + 1).alias("last"))
    listed = kinds.where("mixed").groupBy(F.col("s.id").alias("id"), F.col("s.size").alias("size")).agg(
        F.collect_list(F.struct("gram", "n", "s.begin", "s.end", "s.anchor")).alias("listed"))
    cut = listed.join(texts.select("id", "size", "text").dropDuplicates(["id", "size"]), ["id", "size"]).select(
        "id", "size", "listed", "text").mapInArrow(lambda b: _cut_segments(b, length),
                                                   "gram long, n long, id long, size int, begin int, anchor int, text binary")
    partial = cut.repartition("gram").sortWithinPartitions("gram").mapInArrow(lambda b: _compare(b, length), RANGE)
    ranges = whole.unionByName(partial).groupBy("id", "size").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    joined = texts.join(ranges, ["id", "size"], "left").select("row", "text", "ranges")

    def remove(batches):
        for batch in batches:
            found = [_remains(t, r) for t, r in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            removed, runs, rest = zip(*found) if found else ((), (), ())
            sizes = [len(t) + n for t, n in zip(rest, removed)]
            arrays = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(rest, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["row", "n_bytes", "n_removed", "n_spans", "rest"])

    row = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(remove, f"row {row}, n_bytes long, n_removed long, n_spans long, rest binary")


def unique_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left of it."""
    found = remove_passages(read_table(spark, sf_dir, "documents"), keep=["doc_id"])
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
