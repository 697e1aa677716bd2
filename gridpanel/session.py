"""Session helpers: the shared work folder and a local session for tests and tools."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, artifacts and streaming progress below it,
    so it must be a filesystem every executor sees.  It is never invented here:
    a session without the setting is an error.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def materialize(df, job: str = "materialized"):
    """Write ``df`` once as Parquet in a new folder below the shared folder and read it back.

    Used where a result has several readers: the lineage is cut, so readers
    neither recompute it nor depend on cached blocks of lost executors, and
    later scans get column pruning and filter pushdown on the written table.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/gridpanel/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for ``job`` below the shared folder; reruns overwrite it."""
    return f"{shared_dir(spark)}/gridpanel/{job}"


def local_session(cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A ``local[cores]`` session configured the way the library expects.

    UTC session time, ANSI mode left on, AQE on, no web UI.  ``checkpoint_dir``
    is applied only when the session does not name one already.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("gridpanel")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_KEY, None):
        spark.conf.set(CHECKPOINT_KEY, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
