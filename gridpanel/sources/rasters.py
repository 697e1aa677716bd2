"""Headerless CSV matrices: text files whose line and field positions are the coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A plain decimal number, optionally signed and with an exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
FRAME_FILE_PATTERN = r"^(?:.*/)?archive/grid_([0-9]+)\.csv$"


def read_matrix_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, content) for every file matched by ``path``, one row per whole file."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content")
    )


def matrix_cells(files: DataFrame, name: str = "file_name", content: str = "content") -> DataFrame:
    """One row per file, line and field: ``grid_r``, ``grid_c``, ``raw`` text and ``value``.

    Lines split at LF with a CR before it removed; a final line end adds no
    line.  ``value`` is the field as a double when it is a decimal number,
    else NULL.  Positions keep the file's own orientation.
    """
    body = F.regexp_replace(F.col(content), r"\r?\n\z", "")
    lines = files.select(F.col(name).alias("file_name"), F.posexplode(F.split(body, "\n")).alias("grid_r", "line"))
    lines = lines.withColumn("line", F.regexp_replace("line", r"\r$", ""))
    cells = lines.select(
        "file_name", F.col("grid_r").cast("int").alias("grid_r"),
        F.posexplode(F.split("line", ",", -1)).alias("grid_c", "raw"),
    )
    value = F.when(F.col("raw").rlike(DECIMAL_PATTERN), F.col("raw").try_cast("double"))
    return cells.select("file_name", "grid_r", F.col("grid_c").cast("int").alias("grid_c"), "raw",
                        value.alias("value"))


def frame_series(files: DataFrame, pattern: str = FRAME_FILE_PATTERN) -> DataFrame:
    """The numbered family ``archive/grid_<n>.csv`` as (frame, grid_r, grid_c, level); other files ignored."""
    numbered = files.filter(F.col("file_name").rlike(pattern))
    frame = F.regexp_extract("file_name", pattern, 1).cast("int").alias("frame")
    return matrix_cells(numbered).select(frame, "grid_r", "grid_c", F.col("value").alias("level"))
