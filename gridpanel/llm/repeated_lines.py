"""Remove lines and sentences that an earlier document, or an earlier place, already holds.

Units are compared by a digest of their normalised text, grouped over the whole table.  The occurrence with
the lowest rank stays.  The others go where enough of them follow each other, because short ones repeat by
chance, and their places in the original text are reported.
"""

from __future__ import annotations

import re
from hashlib import md5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridpanel.llm.rows import column, join_uneven, whole_row
from gridpanel.session import materialize
from gridpanel.sources.tables import read_table

#: Characters, white space reduced, that repeated units in a row hold at least to be cut.
MIN_CHARACTERS = 100
#: A unit ends with a line, or with a sentence inside a line.
UNIT_END = r"\n\s*|(?<=[.!?])\s+|(?<=[。！？])"

#: Bytes of a unit's digest: enough to keep some 10^12 units apart.
DIGEST_BYTES = 12

REMOVED = "array<struct<begin: bigint, end: bigint>>"


def units_of(text: str, ends: re.Pattern):
    """(begin, end, normalised words) of every unit that is not blank; blank ones belong to the next."""
    begin = 0
    for end in [*(m.end() for m in ends.finditer(text)), len(text)]:
        words = " ".join(text[begin:end].lower().split())
        if words:
            yield begin, end, words
            begin = end


def _digests(batches, ends: re.Pattern):
    """Digest, rank and number of every unit."""
    for batch in batches:
        digests, rows, numbers = [], [], []
        for row, text in enumerate(batch.column(2)):
            own = [md5(words.encode()).digest()[:DIGEST_BYTES] for _, _, words in units_of(text.as_py() or "", ends)]
            digests += own
            rows += [row] * len(own)
            numbers += range(len(own))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), *(batch.column(k).take(pa.array(rows)) for k in (0, 1)), pa.array(numbers, pa.int32())],
                names=["digest", "place", "order", "unit"])


def _runs(text: str, repeats: list[int], ends: re.Pattern, least: int) -> list[tuple[int, int]]:
    """Ranges of the repeated units that follow each other and hold ``least`` characters together."""
    runs: list[tuple[int, int, int, int]] = []  # number of the last unit, begin, end, characters
    repeated = set(repeats)
    for number, (begin, end, words) in enumerate(units_of(text, ends) if repeated else ()):
        if number in repeated:
            joined = runs and runs[-1][0] == number - 1
            _, first, _, size = runs.pop() if joined else (0, begin, 0, 0)
            runs.append((number, first, end, size + len(words)))
    return [(begin, end) for _, begin, end, size in runs if size >= least]


def remove_repeats(docs: DataFrame, text: str = "text", order: str = "doc_id", ends: str = UNIT_END,
                   min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """Cut runs of units whose words, in lower case, already occur at a lower rank.

    ``ends`` is the pattern after which a unit ends; the default cuts sentences and lines, ``"\\n"`` lines only.
    Runs of fewer than ``min_characters`` stay; with 1 every repeated unit goes.  The rank is ``order`` (nulls
    last), then the row and the place in the text.  Returns ``row`` (all columns), ``text`` without the repeats
    and the white space after them, and ``removed``, the ordered [begin, end) code-point ranges that were cut
    from the original text.  Null texts stay null and a text of repeats alone becomes empty; no row is dropped.
    """
    rows = materialize(docs.select(whole_row(docs.columns), F.monotonically_increasing_id().alias("place")), "repeated_lines")  # fixes the numbers
    own = rows.select("place", F.col("row")[order].alias("order"), F.col("row")[text].alias("text"))
    schema = StructType.fromDDL("digest binary, place long, unit int")
    schema = StructType([*schema.fields[:2], own.schema["order"], schema["unit"]])
    ends = re.compile(ends)
    units = materialize(own.mapInArrow(lambda b: _digests(b, ends), schema), "repeated_lines")
    rank = F.struct(F.col("order").isNull().alias("last"), "order", "place", "unit")
    firsts = materialize(units.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("n")).where("n > 1"), "repeated_lines")
    repeats = join_uneven(units, firsts, ["digest"], "n").where(rank > F.col("first")).groupBy("place").agg(
        F.collect_list("unit").alias("repeats"))
    joined = rows.join(repeats, "place", "left").select("row", "repeats")
    place = docs.columns.index(text)

    def cut(batches):
        for batch in batches:
            rest, removed = [], []
            for value, repeats in zip(batch.column(0).field(place), batch.column(1).to_pylist()):
                value = value.as_py()
                runs = _runs(value or "", repeats or [], ends, min_characters)
                if runs:
                    value = "".join(value[a:b] for a, b in zip([0, *(end for _, end in runs)], [*(begin for begin, _ in runs), len(value)]))
                rest.append(value)
                removed.append([{"begin": begin, "end": end} for begin, end in runs])
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rest, pa.string()), pa.array(removed, kind)], names=["row", "text", "removed"])

    return joined.mapInArrow(cut, StructType([joined.schema["row"], *StructType.fromDDL(f"text string, removed {REMOVED}").fields]))


def without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns, with repeated passages cut from the text."""
    found = remove_repeats(docs, text)
    return found.select(*[column("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's text without passages that earlier documents hold, and where those were."""
    found = remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "text", "removed", F.size("removed").alias("n_removed"))
