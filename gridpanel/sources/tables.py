"""Parquet tables as delivered: one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` (``root/name.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
