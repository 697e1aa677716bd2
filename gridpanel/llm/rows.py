"""Run a Python function over batches of one text column while the rest of each row passes through."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Bytes of text handed to a function at once; a single longer text goes alone.
SLICE_BYTES = 4 << 20
#: A key is common if it holds more than one in this many rows, so there are at most as many common keys.
COMMON = 10_000


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def whole_row(columns: list[str]) -> Column:
    """A struct ``row`` of these columns, which keeps their names apart from those of a result."""
    return F.struct(*map(column, columns)).alias("row")


def slices(batch: pa.RecordBatch, texts: pa.Array, limit: int = SLICE_BYTES):
    """Consecutive parts of ``batch`` and ``texts`` that hold about ``limit`` bytes of text each."""
    first, held = 0, 0
    for i, value in enumerate(texts):
        size = value.as_buffer().size if value.is_valid else 0
        if held and held + size > limit:
            yield batch.slice(first, i - first), texts.slice(first, i - first)
            first, held = i, 0
        held += size
    if first < batch.num_rows:
        yield batch.slice(first), texts.slice(first)


def annotate(df: DataFrame, text: str, keep: list[str], found: StructType, start: Callable) -> DataFrame:
    """Columns ``row`` (a struct of ``keep``) and ``found`` (what the function says of the text).

    ``start()`` runs once per task and returns a function from a list of UTF-8 texts (None for null)
    to one Arrow array per field of ``found``.  The two structs keep the names of the input apart
    from those of the result.  No rows are moved between tasks, and a text that is kept is sent once.
    """
    place = keep.index(text) if text in keep and df.schema[text].dataType.simpleString() == "string" else None
    rows = df.select(whole_row(keep), *([column(text).cast("binary").alias("text")] if place is None else []))
    schema = StructType([StructField("row", rows.schema["row"].dataType), StructField("found", found)])

    def run(batches):
        work = start()
        for batch in batches:
            texts = batch.column(1) if place is None else batch.column(0).field(place)
            for part, own in slices(batch, texts.cast(pa.large_binary())):
                structs = pa.StructArray.from_arrays(work(own.to_pylist()), names=found.fieldNames())
                yield pa.RecordBatch.from_arrays([part.column(0), structs], names=["row", "found"])

    return rows.mapInArrow(run, schema)


def join_uneven(rows: DataFrame, values: DataFrame, on: list[str], uses: str) -> DataFrame:
    """Inner join of ``rows`` with ``values``, one row for each key with the number of its ``uses`` in ``rows``.

    Rows of common keys are joined where they are, by sending out the at most ``COMMON`` values of such keys.
    Only the others are shuffled, so no task receives all rows of a common key.  Both tables are read twice.
    """
    total = rows.count()
    common = F.broadcast(values.where(F.col(uses) * COMMON > total))
    rest = rows.join(common.select(*on), on, "left_anti").join(values.where(F.col(uses) * COMMON <= total), on)
    return rows.join(common, on).unionByName(rest)
