"""Writers: headerless matrix files, CSV and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def matrix_lines(cells: DataFrame, file_name: str = "file_name", row: str = "grid_r",
                 col: str = "grid_c", text: str = "text") -> DataFrame:
    """One row per file and line: the line's fields joined by commas in column order.

    Each line gathers one row of the grid (bounded by the grid's width), never
    a whole file or table.  Missing values become empty fields.
    """
    grouped = cells.groupBy(file_name, row).agg(
        F.sort_array(
            F.collect_list(F.struct(F.col(col).alias("c"), F.coalesce(F.col(text), F.lit("")).alias("t")))
        ).alias("_f")
    )
    return grouped.select(
        F.col(file_name).alias("file_name"),
        F.col(row).cast("int").alias("line_no"),
        F.array_join(F.transform("_f", lambda s: s["t"]), ",").alias("line"),
    )


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def write_matrix_files(lines: DataFrame, out_dir: str) -> list[str]:
    """Write every file of ``lines`` (file_name, line_no, line) as its own text file.

    Lines are range-sorted within one task per file and written through
    Spark's text writer into a staging folder below ``out_dir``; each part file
    is then renamed to ``out_dir/<file_name>`` (an atomic rename that replaces
    an earlier copy), and the staging folder made by this call is removed.  Returns the file names.
    """
    spark = lines.sparkSession
    import uuid

    staging = f"{out_dir.rstrip('/')}/_staging_{uuid.uuid4().hex}"
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.partitionBy("file_name").mode("errorifexists").text(staging)
    )
    fs, staging_path = _hadoop_fs(spark, staging)
    jvm = spark._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(spark._jsc.hadoopConfiguration())
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    names = []
    for status in fs.listStatus(staging_path):
        folder = status.getPath()
        part = folder.getName()
        if not part.startswith("file_name="):
            continue
        name = jvm.java.net.URLDecoder.decode(part[len("file_name="):], "UTF-8")
        parts = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {name}, found {len(parts)}")
        target = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{name}")
        context.rename(parts[0], target, overwrite)
        names.append(name)
    fs.delete(staging_path, True)
    return sorted(names)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet, replacing ``path``; any error propagates (there is no fallback format)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write headed CSV keeping white space, quotes and line ends of every field."""
    (
        df.write.mode("overwrite")
        .option("header", str(header).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .csv(path)
    )
