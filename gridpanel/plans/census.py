"""CSV round trips of the census sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpanel.session import fresh_dir
from gridpanel.sources.csv import read_csv_table, read_csv_with_schema
from gridpanel.sources.sinks import write_csv
from gridpanel.sources.tables import read_table

CENSUS = "census_sample"


def census_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the census sample as headed CSV into a new folder and read it back unchanged.

    White space is kept on both sides, so ' Private' and ' ?' survive, and
    only an empty field is read as NULL, so tokens such as 'N/A' stay text.
    """
    census = read_table(spark, root, CENSUS)
    out = fresh_dir(spark, "census_csv")
    write_csv(census, out)
    return read_csv_with_schema(spark, out, census.schema)


def scan_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed census CSV export with inferred types and the usual missing-value tokens."""
    return read_csv_table(spark, path)
