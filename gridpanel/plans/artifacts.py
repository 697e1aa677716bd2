"""Model inputs exported as files for other tools, and a summary of what those files hold.

Tables for people and spreadsheets are headed CSV, scaled features are Parquet, and the run's settings are one
JSON record.  All of them are published together: readers see the files of one finished run, never a mix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from gridpanel.functions.labels import PANEL_EDGES
from gridpanel.grid import SOUTH_GRID
from gridpanel.operators.balance import DEFAULT_SEED
from gridpanel.operators.panel import PANEL_COLUMNS, class_balance, temporal_split
from gridpanel.operators.reduce import fit_pca
from gridpanel.plans.events import DEFAULT_TEST_START, EVENTS, MEASURED, cleaned_events, feature_panel
from gridpanel.plans.model import DEFAULT_COMPONENTS, KEYS, SCALED, scale_splits
from gridpanel.session import job_dir, materialize
from gridpanel.sources.generations import publish
from gridpanel.sources.sinks import write_csv, write_parquet

SPLITS = ("train", "test")
# Artifact -> (format, schema as written).
Written = dict[str, tuple[str, StructType]]


def write_artifacts(spark: SparkSession, root: str, out: str, test_start: str = DEFAULT_TEST_START,
                    q: float = 0.99) -> Written:
    """Build the panel from the events and write every artifact below ``out``; an error stops the job."""
    written: Written = {}

    def write(name: str, table: DataFrame, kind: str = "csv") -> None:
        if kind == "json":
            table.coalesce(1).write.mode("overwrite").json(f"{out}/{name}")
        else:
            (write_csv if kind == "csv" else write_parquet)(table, f"{out}/{name}")
        written[name] = (kind, table.schema)

    panel = materialize(temporal_split(feature_panel(cleaned_events(spark, root, MEASURED), q=q), test_start), "panel")
    _, scaled = scale_splits(panel)
    for split in SPLITS:
        part = panel.where(F.col("split") == split)
        write(split, part.select(*PANEL_COLUMNS))
        write(f"y_{split}", part.select(*KEYS, "label"))
        write(f"x_{split}_scaled", scaled.where(F.col("split") == split).select(*KEYS, *SCALED), "parquet")
    write("class_balance", class_balance(panel))

    features = {split: spark.read.parquet(f"{out}/x_{split}_scaled") for split in SPLITS}
    components = fit_pca(features["train"], SCALED, DEFAULT_COMPONENTS)
    loadings = components.loadings(spark)
    write("pca_components", loadings.select("component", "feature", "loading"))
    write("pca_explained_variance", loadings.select("component", "variance_ratio").distinct())
    for split in SPLITS:
        write(f"pca_{split}", components.transform(features[split], KEYS))

    settings = spark.range(1).select(
        F.lit(f"{root}/{EVENTS}.parquet").alias("input"), F.lit(out).alias("outdir"),
        F.lit(SOUTH_GRID.rows).alias("grid_rows"), F.lit(SOUTH_GRID.cols).alias("grid_cols"),
        F.lit(SOUTH_GRID.lat_step).alias("cell_deg"), F.lit(q).alias("winsor_quantile"),
        F.lit(test_start).alias("test_start"), F.array(*map(F.lit, PANEL_EDGES)).alias("label_bins"),
        F.lit(False).alias("apply_smote"), F.lit(DEFAULT_SEED).alias("random_state"))
    write("metadata", settings, "json")
    return written


def read_artifact(spark: SparkSession, path: str, kind: str, schema: StructType) -> DataFrame:
    """The table in the files below ``path``; a field that doesn't fit ``schema`` is an error."""
    if kind == "parquet":
        return spark.read.parquet(path)
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    return reader.json(path) if kind == "json" else reader.option("escape", '"').csv(path, header=True)


def file_summary(table: DataFrame, name: str, kind: str) -> DataFrame:
    """One row per column: its position, the table's rows, filled cells and the sum of squares of its numbers.

    Principal components carry their joint sum of squares, since those with equal variance may be rotated.
    """
    fields = table.schema.fields
    numeric = [isinstance(f.dataType, NumericType) and kind != "json" for f in fields]
    squares = [F.sum(F.col(f.name).cast("double") ** 2) if number else F.lit(None).cast("double")
               for f, number in zip(fields, numeric)]
    totals = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count(f.name).alias(f"filled{i}") for i, f in enumerate(fields)],
                       *[s.alias(f"squares{i}") for i, s in enumerate(squares)])
    projected = [i for i, f in enumerate(fields) if f.name.startswith("pc")]
    joint = reduce(lambda a, b: a + b, [F.col(f"squares{i}") for i in projected]) if projected else None
    columns = [F.struct(
        F.lit(i).alias("position"), F.lit(f.name).alias("column"), "rows", F.col(f"filled{i}").alias("non_null"),
        (joint if i in projected else F.col(f"squares{i}")).alias("square_sum")) for i, f in enumerate(fields)]
    found = totals.select(F.inline(F.array(*columns)))
    return found.select(F.lit(name).alias("artifact"), F.lit(kind).alias("format"), "position", "column", "rows",
                        "non_null", "square_sum")


def preprocessing_artifacts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Publish all artifacts of a new run in ``folder`` and describe each column of the files as read back.

    ``folder`` is by default a fixed one below the shared folder.  ``generations.published`` tells where its
    current files lie; a rerun writes a whole new set and then replaces the old one in one step.
    """
    written: Written = {}
    current = publish(spark, folder or job_dir(spark, "preprocessing_artifacts"),
                      lambda out: written.update(write_artifacts(spark, root, out)))
    return reduce(DataFrame.unionByName, [
        file_summary(read_artifact(spark, f"{current}/{name}", kind, schema), name, kind)
        for name, (kind, schema) in written.items()])
