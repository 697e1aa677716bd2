"""Filling the gaps of sparse series without moving the filled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_positions(rows: DataFrame, ranges: DataFrame, key: str, position: str) -> DataFrame:
    """Every whole ``position`` from ``first`` to ``last`` of each key, with the values of ``rows`` or NULL.

    ``ranges`` holds (key, first, last), one row for each key.  ``rows`` holds at most one row for a key and
    position, inside that key's range; keys without a range are left out.

    Only the known rows are shuffled, by ``key``.  Each of them then expands into itself and the gap up to the
    next one, inside its partition, so windows over ``key`` need no further shuffle.  The number of partitions
    is set, because one chosen by the few known rows would leave all the filled ones to a single task.
    """
    values = [c for c in rows.columns if c not in (key, position)]
    before = ranges.select(key, (F.col("first") - 1).alias(position), F.struct("first", "last").alias("_range"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = rows.unionByName(before, allowMissingColumns=True).repartition(parts, key)
    in_order = Window.partitionBy(key).orderBy(position)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = known.withColumns({
        "_range": F.last("_range", ignorenulls=True).over(so_far),
        "_next": F.lead(position).over(in_order),
    }).where(F.col("_range").isNotNull())
    end = F.coalesce(F.col("_next") - 1, F.col("_range.last"))
    filled = known.withColumn("_position", F.explode(F.sequence(F.col(position), end)))
    filled = filled.where(F.col("_position") >= F.col("_range.first"))
    own = F.col("_position") == F.col(position)
    return filled.select(key, F.col("_position").alias(position), *[F.when(own, F.col(c)).alias(c) for c in values])
