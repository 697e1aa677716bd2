"""Continuous cleaning and cell-month totals of conflict events as they arrive.

A row is dropped only if every column equals that of an earlier arrival,
however long ago that was; no row is ever dropped for being late.  The state
behind this holds a 128-bit digest of each distinct row, not the row itself,
and is spread over all tasks.  Progress lives in a checkpoint in
the shared folder, and each micro-batch is written under its batch id with
overwrite, so a restart replays an unfinished batch into the same place
instead of appending it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.dates import month_end
from gridpanel.functions.grid import point_cell
from gridpanel.grid import SOUTH_GRID
from gridpanel.operators import clean as C
from gridpanel.streaming.upsert import latest_rows, write_batch

def drop_repeats(arrivals: DataFrame) -> DataFrame:
    """Rows that equal no earlier arrival in every column."""
    digests = C.row_digests(arrivals)
    return arrivals.withColumns(digests).dropDuplicates([*digests]).drop(*digests)


def clean_stream(raw: DataFrame) -> DataFrame:
    """The cleaning of :func:`gridpanel.operators.clean.clean_events` on a streaming DataFrame."""
    df = C.normalize_columns(raw)
    C.require_columns(df)
    df = C.filter_valid_coords(drop_repeats(df))
    df = C.parse_dates(df)
    df = C.null_negatives(df)
    df = C.trim_text(df)
    df = C.fill_from_column(df)
    df = C.fill_constant(df)
    return C.drop_missing_required(df)


def read_arrivals(spark: SparkSession, source: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A Parquet folder read as a stream, ``files_per_batch`` files at a time in name order."""
    return (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def run_clean_stream(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                     files_per_batch: int = 1) -> DataFrame:
    """Clean every arrival under ``source`` into ``out_dir`` and return the output table.

    Runs until all present arrivals are processed (``availableNow``); rerun
    with the same checkpoint it continues where it stopped.
    """
    cleaned = clean_stream(read_arrivals(spark, source, schema, files_per_batch))
    query = (
        cleaned.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, out_dir, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out_dir).drop("batch_id")


def cell_month_stream(cleaned: DataFrame) -> DataFrame:
    """Running events, uncapped deaths and civilian deaths per (month, south-first cell).

    The state holds one row per cell-month, a table bounded by the grid and
    the calendar, so it needs no watermark and a late event updates its old
    month.
    """
    _, _, cid = point_cell(F.col("latitude"), F.col("longitude"), SOUTH_GRID)
    keyed = cleaned.select(month_end(F.col("date_start")).alias("month"), cid.alias("cell_id"),
                           "best", "deaths_civilians")
    return keyed.groupBy("month", "cell_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("best").alias("deaths"),
        F.sum("deaths_civilians").alias("deaths_civilians"),
    )


def run_cell_month_stream(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Upsert changed cell-month totals after each batch; return the keyed table's current rows."""
    totals = cell_month_stream(clean_stream(read_arrivals(spark, source, schema, files_per_batch)))
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, out_dir, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = latest_rows(spark.read.parquet(out_dir), ["month", "cell_id"])
    return rows.select("month", "cell_id", "events", "deaths", "deaths_civilians")
