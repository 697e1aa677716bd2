"""Keep the event table up to date across releases: current rows, superseded ones, and what revisions changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators.clean import dedupe_rows
from gridpanel.operators.sizing import checked_broadcast
from gridpanel.plans.events import raw_events
from gridpanel.session import fresh_dir, materialize
from gridpanel.sources.generations import publish, published
from gridpanel.sources.sinks import write_parquet

DIGEST = "row_digest"


def _best() -> Column:
    """The best estimate, or NULL if it is missing, NaN or negative."""
    return F.when(~F.isnan("best") & (F.col("best") >= 0), F.col("best").cast("double"))


def _rank() -> Column:
    """Orders versions of an event: by arrival, then by estimate, where a missing one is the smallest."""
    return F.struct("ingested_at", F.coalesce(_best(), F.lit(-1.0)).alias("best"), DIGEST)


def changes(versions: DataFrame) -> DataFrame:
    """One row for each event id: its number of versions, and the first and the current estimate."""
    estimate = lambda of: F.when(of["best"] >= 0, of["best"])
    ends = versions.groupBy("id").agg(F.count("*").alias("versions"), F.min(_rank()).alias("first"), F.max(_rank()).alias("last"))
    return ends.select(
        "id", "versions", F.col("first.ingested_at").alias("first_ingested_at"), F.col("last.ingested_at").alias("last_ingested_at"),
        estimate(F.col("first")).alias("first_best"), estimate(F.col("last")).alias("best"),
        (estimate(F.col("last")) - estimate(F.col("first"))).alias("best_change"))


def divide(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest version of every id, and all other rows; those without an id are among the others.

    Most events have one version, so the few keys of superseded ones are sent to the wide rows, which stay in place.
    """
    latest = rows.groupBy("id").agg(F.max(_rank()).alias("last")).select("id", F.col(f"last.{DIGEST}").alias(DIGEST))
    known = rows.where("id IS NOT NULL")
    keys = known.select("id", DIGEST).join(latest, ["id", DIGEST], "left_anti")
    superseded = checked_broadcast(materialize(keys, "superseded"))
    history = known.join(superseded, ["id", DIGEST], "left_semi").unionByName(rows.where("id IS NULL"))
    return known.join(superseded, ["id", DIGEST], "left_anti"), history


def update_versions(events: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Merge ``events`` into the tables in ``folder``; returns the current rows and the history.

    Rows equal in every column count once, whether they come together or in different releases.  ``current``
    holds the latest version of every id with all its columns and ``history`` all others.  Both are switched
    over in one step, and without new versions they stay as they are.  The versions of one id are told apart by
    a digest, so that they spread over tasks however many there are.
    """
    spark = events.sparkSession
    digest = F.xxhash64(*[F.col(f"`{c}`") for c in sorted(events.columns)])
    rows = dedupe_rows(events).withColumn(DIGEST, digest)
    old = published(spark, folder)
    tables = lambda at: tuple(spark.read.parquet(f"{at}/{name}") for name in ("current", "history"))
    if old:
        known = tables(old)[0].unionByName(tables(old)[1])
        new = materialize(rows.join(known.select("id", DIGEST), ["id", DIGEST], "left_anti").select(*rows.columns), "new_versions")
        if new.isEmpty():
            return tables(old)
        rows = known.unionByName(new)
    rows = materialize(rows, "versions")
    current, history = divide(rows)

    def write(at: str) -> None:
        write_parquet(current, f"{at}/current")
        write_parquet(history, f"{at}/history")

    return tables(publish(spark, folder, write))


def current_event_versions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """What revisions changed for each event, after bringing the tables in ``out_dir`` up to date.

    By default they are built in a new folder below the shared one.
    """
    current, history = update_versions(raw_events(spark, root), (out_dir or fresh_dir(spark, "event_versions")).rstrip("/"))
    return changes(current.unionByName(history))
