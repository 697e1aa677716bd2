"""Link near-duplicate documents whose SimHash fingerprints differ in few bits.

Distinct fingerprints are matched by a self-join of binary tries: a pair of nodes is followed down both
tries together, each level at which they part costs one bit, and the pair is dropped when the allowed
distance is used up.  To spread the work, the bits are rotated so that each of several blocks heads a
trie of its own: two fingerprints within the distance agree on at least one whole block, so the subtrees
below equal blocks can be joined separately.  A subtree that is still large is divided again by blocks of
its remaining bits.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridpanel.llm.components import connected_components
from gridpanel.llm.rows import annotate
from gridpanel.session import materialize
from gridpanel.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Fingerprints that one subtree may hold before it is divided again.
SUBTREE = 20_000
#: Node pairs followed at once, which bounds the memory of a join.
FRONTIER = 1 << 20

FOUND = StructType([StructField("fingerprint", LongType())])

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in over half of its shingles' XXH64 hashes.

    Words are split at ASCII white space and A-Z is lower-cased.  A text of fewer words than a shingle
    is one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[k:] for k in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[first:first + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", keep: list[str] | None = None, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``row`` (the columns ``keep``, by default all) and ``found.fingerprint`` as a signed long."""
    def start():
        return lambda texts: [pa.array(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))]

    return annotate(docs, text, docs.columns if keep is None else keep, FOUND, start)


def trie_join(groups: np.ndarray, prints: np.ndarray, distance: int):
    """Index pairs of fingerprints in the same group within ``distance`` bits, in blocks.

    Rows must be ordered by group and fingerprint and hold no repeats.  A trie node is a range of rows;
    a frontier entry is two nodes of one level and the bits by which they differ so far.
    """
    firsts = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1))
    lasts = np.append(firsts[1:], len(groups))
    some = lasts - firsts > 1
    root = np.stack([firsts[some], lasts[some], firsts[some], lasts[some], np.zeros(some.sum(), np.int64)])
    todo = [(BITS - 1, root)]
    while todo:
        level, pairs = todo.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            todo += [(level, pairs[:, :half]), (level, pairs[:, half:])]
            continue
        a, a_end, b, b_end, spent = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        left, right = a[leaves], b[leaves]
        near = (left < right) & (np.bitwise_count(prints[left] ^ prints[right]) <= distance)
        if near.any():
            yield left[near], right[near]
        a, a_end, b, b_end, spent = pairs[:, ~leaves]
        if level < 0 or not len(a):
            continue
        ones = np.concatenate([[0], np.cumsum(prints >> np.uint64(level) & np.uint64(1), dtype=np.int64)])
        a_cut, b_cut = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        own = a == b  # a node with itself has one mixed pair of children, not two
        children = np.concatenate([
            np.stack([a, a_cut, b, b_cut, spent]),
            np.stack([a_cut, a_end, b_cut, b_end, spent]),
            np.stack([a, a_cut, b_cut, b_end, spent + 1]),
            np.stack([a_cut, a_end, b, b_cut, spent + 1])[:, ~own],
        ], axis=1)
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= distance)
        todo.append((level - 1, children[:, alive]))


def _merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Roots of all rows after linking ``left`` with ``right``; a root is the smallest row of its set."""
    while True:
        a, b = roots[left], roots[right]
        if np.array_equal(a, b):
            return roots
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := roots[roots], roots):
            roots = up


def _links(batches, distance: int):
    """Link each fingerprint of a task's subtrees to the first one that its matches connect it with."""
    batches = list(batches)
    if not batches:
        return
    trie, shared, prints = (c.to_numpy() for c in pa.Table.from_batches(batches).columns)
    order = np.lexsort((prints.view(np.uint64), shared, trie))
    trie, shared, prints = trie[order], shared[order], prints[order]
    groups = np.cumsum((np.diff(trie, prepend=-1) != 0) | (np.diff(shared, prepend=0) != 0))
    roots = np.arange(len(prints))
    for left, right in trie_join(groups, prints.view(np.uint64), distance):
        roots = _merge(roots, left, right)
    moved = np.flatnonzero(roots != np.arange(len(roots)))
    yield pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[roots[moved]])], names=["a", "b"])


def _divided(masks: list[int], distance: int) -> list[tuple[int, int]]:
    """(parent, mask) of the tries below each parent: its shared bits and one block of the others more."""
    out = []
    for parent, mask in enumerate(masks):
        places = np.array([i for i in range(BITS) if not mask >> i & 1])
        out += [(parent, mask | sum(1 << i for i in block.tolist())) for block in np.array_split(places, distance + 1)]
    return out


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, subtree: int = SUBTREE) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has one column ``fingerprint`` without repeats.  A subtree yields fewer links than it has
    fingerprints, however many pairs match.  Fingerprints that share all but b bits number 2^b at most,
    so dividing large subtrees comes to an end.
    """
    masks, links = [0], None
    level = prints.select(F.lit(0).cast("long").alias("trie"), F.lit(0).cast("long").alias("shared"), "fingerprint")
    while level is not None:
        divided = _divided(masks, distance)
        masks = [mask for _, mask in divided]
        tries = F.array(*[
            F.struct(F.lit(parent).alias("parent"), F.lit(k).cast("long").alias("trie"),
                     F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).alias("mask"))
            for k, (parent, mask) in enumerate(divided)])
        level = level.select("fingerprint", F.explode(F.filter(tries, lambda t: t["parent"] == F.col("trie"))).alias("t")).select(
            F.col("t.trie").alias("trie"), F.col("fingerprint").bitwiseAND(F.col("t.mask")).alias("shared"), "fingerprint")
        large = materialize(level.groupBy("trie", "shared").count().where(F.col("count") > subtree).select("trie", "shared"), "subtrees")
        more = not large.isEmpty() and BITS - masks[0].bit_count() > 2 * distance
        small = level.join(large, ["trie", "shared"], "left_anti") if more else level
        found = small.repartition("trie", "shared").select("trie", "shared", "fingerprint").mapInArrow(
            lambda batches: _links(batches, distance), "a long, b long")
        links = found if links is None else links.unionByName(found)
        level = level.join(large, ["trie", "shared"], "left_semi") if more else None
    return links


def components(rows: DataFrame, order: list[str], distance: int = MAX_DISTANCE) -> DataFrame:
    """(``fingerprint``, ``first``): the least ``order`` values of all rows that a fingerprint connects to.

    Null values of ``order`` come last.
    """
    rank = F.struct(*[part for c in order for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))])
    own = materialize(rows.groupBy("fingerprint").agg(F.min(rank).alias("first")), "fingerprints")
    roots = connected_components(near_links(own.select("fingerprint"), distance))
    linked = own.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = linked.groupBy("root").agg(F.min("first").alias("first"))
    return linked.select("fingerprint", "root").join(least, "root").select("fingerprint", "first")


def keep_one(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = SHINGLE_WORDS,
             distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each group of near duplicates, unchanged: that with the smallest ``doc_id``.

    Of rows that also share their id, one stays.  Null, empty and white-space texts all have fingerprint 0
    and so form one group, to which texts with a fingerprint of few set bits may belong.
    """
    found = fingerprints(docs, text, shingle=shingle).select(
        "row", F.col(f"row.{doc_id}").alias("id"), "found.fingerprint", F.monotonically_increasing_id().alias("place"))
    rows = materialize(found, "near_duplicates")  # fixes the places
    firsts = components(rows.select("fingerprint", "id", "place"), ["id", "place"], distance).select(
        F.col("first.place").alias("place")).distinct()
    return rows.select("row", "place").join(firsts, "place", "left_semi").select("row.*")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document id that chains of near duplicates lead to."""
    docs = fingerprints(read_table(spark, sf_dir, "documents"), keep=["doc_id"]).select("row.doc_id", "found.fingerprint")
    docs = materialize(docs, "near_duplicates")
    groups = components(docs, ["doc_id"])
    return docs.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id"))
