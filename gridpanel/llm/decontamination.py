"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words.

Every run of ten words of a benchmark item is a pattern (an item of fewer words is one pattern).
The search looks at the last two words under its window: a shift table says how far it may move on
without missing a pattern, which is nine words for nearly every pair.  Where the shift is zero, the
bucket of that pair names the patterns that can end there, and a direct comparison confirms them.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from gridpanel.llm.rows import annotate
from gridpanel.session import materialize
from gridpanel.sources.tables import read_table

WINDOW = 10
#: Benchmark text searched for in one pass over the documents.  A larger benchmark takes several passes.
PASS_BYTES = 32 << 20

#: Lower-cases A-Z, keeps 0-9, a-z and every byte of a non-ASCII character, and blanks the rest.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("hits", ArrayType(LongType())),
    StructField("items", ArrayType(StringType())),
])


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or b"").translate(_WORD_BYTES).split()


class PatternTable:
    """Shift and bucket tables for patterns of one length."""

    def __init__(self, length: int, patterns: set[tuple[bytes, ...]]):
        self.length = length
        self.block = min(2, length)
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = defaultdict(list)
        for pattern in patterns:
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shifts[block] = min(length - end, self.shifts.get(block, length))
            self.buckets[pattern[length - self.block:]].append(pattern)

    def occurrences(self, text: list[bytes]):
        """(first word, pattern) of every occurrence, in order."""
        length, block, skip = self.length, self.block, self.length - self.block + 1
        shifts, end, n = self.shifts, self.length, len(text)
        while end <= n:
            tail = tuple(text[end - block:end])
            shift = shifts.get(tail, skip)
            if shift == 0:
                for pattern in self.buckets[tail]:
                    if tuple(text[end - length:end]) == pattern:
                        yield end - length, pattern
                shift = 1
            end += shift


def pattern_items(items, window: int = WINDOW) -> dict[tuple[bytes, ...], set[str]]:
    """Pattern -> ids of the items that hold it, from (id, UTF-8 text) pairs."""
    found: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item_id, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            found[tuple(own[i:i + size])].update([] if item_id is None else [str(item_id)])
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None,
                  item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Search whole documents for the passages of ``benchmark``.

    Returns ``row`` (the columns ``keep``, by default all) and ``found``: ``n_words``; ``hits``, the
    sorted positions of the words inside passages; ``items``, the sorted ids of the items with a
    passage in the document.  Null and empty texts have no words and no hits; items without words
    match nothing; a repeated item counts once; an item without an id marks words but is not listed.
    Patterns travel to the tasks in parts of about ``pass_bytes`` of benchmark text, with one pass over
    the documents for each part.
    """
    keep = docs.columns if keep is None else keep
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = size // pass_bytes + 1
    share = lambda k: docs.sparkSession.sparkContext.broadcast(
        pattern_items(items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect(), window))
    search = lambda df, column, columns, patterns: annotate(df, column, columns, FOUND, lambda: _search(patterns.value))
    if passes == 1:
        return search(docs, text, keep, share(0))
    out = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    out = search(out, "text", ["row", "text"], share(0))
    for k in range(1, passes):
        before = materialize(out, "passages").select("row.*", F.col("found").alias("before"))
        more = search(before, "text", ["row", "text", "before"], share(k))
        union = lambda name: F.array_sort(F.array_union(f"row.before.{name}", f"found.{name}")).alias(name)
        out = more.select(F.struct("row.row", "row.text").alias("row"),
                          F.struct("found.n_words", union("hits"), union("items")).alias("found"))
    return out.select("row.row", "found")


def _search(patterns: dict[tuple[bytes, ...], set[str]]):
    by_length = defaultdict(set)
    for pattern in patterns:
        by_length[len(pattern)].add(pattern)
    tables = [PatternTable(length, own) for length, own in sorted(by_length.items())]

    def work(texts: list[bytes | None]) -> list[pa.Array]:
        counts, hits, items = [], [], []
        for text in texts:
            own = words(text)
            positions, ids = set(), set()
            for table in tables:
                for first, pattern in table.occurrences(own):
                    positions.update(range(first, first + table.length))
                    ids |= patterns[pattern]
            counts.append(len(own))
            hits.append(sorted(positions))
            items.append(sorted(ids))
        return [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]

    return work


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without any benchmark passage, unchanged."""
    found = find_passages(docs, benchmark, text)
    return found.where(F.size("found.hits") == 0).select("row.*")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and which items it repeats.

    ``items_sha256`` digests the comma-joined sorted item ids, so two documents with the same leak
    compare equal without carrying the list.
    """
    found = find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "row.doc_id", "found.n_words",
        F.size("found.hits").cast("bigint").alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
    )
