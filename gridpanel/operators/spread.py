"""Spreading an event's deaths over the months its date interval covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.functions.dates import month_start

MONTH_STARTS = "month_starts"
OVERLAP = "overlap"


def spread_over_months(df: DataFrame, value: str = "best", start: str = "date_start",
                       end: str = "date_end", mode: str = MONTH_STARTS) -> DataFrame:
    """One row per input row and month with ``month``, ``share`` and ``n_months``.

    ``month_starts``: the months are the first days of months lying in
    [start, end]; with none, the whole value goes to the first month start on
    or after ``start``.  ``overlap``: every calendar month from start's month
    to end's month (start's month alone when end precedes it).  Each month
    receives ``value / n_months``, so totals are conserved.
    """
    s = F.col(start)
    e = F.col(end)
    if mode == MONTH_STARTS:
        first_day = month_start(s)
        on_boundary = F.to_timestamp_ntz(first_day) == s.cast("timestamp_ntz")
        first = F.when(on_boundary, first_day).otherwise(F.add_months(first_day, 1))
        last = F.greatest(first, month_start(e))
    elif mode == OVERLAP:
        first = month_start(s)
        last = F.greatest(first, month_start(e))
    else:
        raise ValueError(f"mode must be {MONTH_STARTS!r} or {OVERLAP!r}, not {mode!r}")
    months = F.sequence(first, F.coalesce(last, first), F.expr("INTERVAL 1 MONTH"))
    # A plain explode lets Spark drop rows without months early, and that test works out every date expression
    # behind ``months`` dozens of times a row.  Rows without months are dropped after an outer one instead.
    return (
        df.withColumn("_months", months)
        .withColumn("n_months", F.size("_months"))
        .withColumn("month", F.explode_outer("_months"))
        .where(F.col("month").isNotNull())
        .withColumn("share", F.col(value) / F.col("n_months"))
        .drop("_months")
    )


def month_frames(spread: DataFrame) -> DataFrame:
    """Months receiving a share, numbered as frames from 0 in time order.

    The numbering window runs over the distinct months only, a table bounded
    by the calendar (a few hundred rows), never over the events.
    """
    from pyspark.sql import Window

    months = spread.groupBy("month").agg(
        F.count(F.lit(1)).alias("events"), F.sum("share").alias("deaths")
    )
    return months.withColumn(
        "frame", (F.row_number().over(Window.orderBy("month")) - 1).cast("int")
    ).select("month", "frame", "events", "deaths")
