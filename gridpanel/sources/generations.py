"""Sets of tables that are replaced together: written beside the old ones, then switched over in one step."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

POINTER = "_published"


def _filesystem(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def published(spark: SparkSession, folder: str) -> str | None:
    """The folder of the tables that readers of ``folder`` should use, or None before the first were published."""
    store, pointer = _filesystem(spark, f"{folder}/{POINTER}")
    if not store.exists(pointer):
        return None
    stream = store.open(pointer)
    try:
        return f"{folder}/{stream.readUTF()}"
    finally:
        stream.close()


def publish(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder below ``folder``, then point readers to it; returns that folder.

    The pointer is replaced by one rename.  If ``write`` fails or the job stops, readers keep the old tables,
    whole.  Older generations stay, for readers that still use them.
    """
    name = f"generation-{uuid.uuid4().hex}"
    write(f"{folder}/{name}")
    store, draft = _filesystem(spark, f"{folder}/{POINTER}-{name}")
    stream = store.create(draft)
    stream.writeUTF(name)
    stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(draft.toUri(), spark._jsc.hadoopConfiguration()).rename(
        draft, hadoop.Path(f"{folder}/{POINTER}"), overwrite)
    return f"{folder}/{name}"
