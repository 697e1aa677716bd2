"""Cleaning steps for raw event tables and the job that chains them.

Order matters and follows the delivery format: exact repeats are removed while
the text is still raw, so rows differing only in white space or case survive as
separate rows; coordinates are then validated, dates parsed, negative counts
nulled, text trimmed and gaps filled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gridpanel.functions.dates import parse_timestamp_text
from gridpanel.functions.grid import finite
from gridpanel.functions.text import trim_unicode

TEXT_COLUMNS = ("country", "region", "adm_1", "side_a", "side_b")
DEATH_COLUMNS = ("best", "deaths_civilians")
DATE_COLUMNS = ("date_start", "date_end")
REQUIRED_COLUMNS = ("date_start", "latitude", "longitude", "best")
#: Wide rows, about, that one task compares with each other.
TASK_ROWS = 100_000


def normalized_names(names: list[str]) -> list[str]:
    """Trimmed, lower-cased names; two columns mapping to one name is an error."""
    out = [n.strip().lower() for n in names]
    seen: dict[str, str] = {}
    for src, dst in zip(names, out):
        if dst in seen:
            raise ValueError(f"columns {seen[dst]!r} and {src!r} both normalise to {dst!r}")
        seen[dst] = src
    return out


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its trimmed lower-case form, rejecting collisions."""
    return df.toDF(*normalized_names(df.columns))


def require_columns(df: DataFrame, columns: tuple[str, ...] = REQUIRED_COLUMNS) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns {missing}")


def valid_coordinates(lat: Column, lon: Column) -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180], ends included; NULL/NaN fail."""
    return (
        finite(lat)
        & finite(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def row_digests(df: DataFrame) -> dict[str, Column]:
    """Two 64-bit digests over all columns, which rows share only if they are equal in every column."""
    # Hashing skips nulls, so which columns are null goes into the digest as well.
    cells = [part for c in df.columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    return {"_first": F.xxhash64(*cells), "_second": F.xxhash64(F.lit("second"), *cells)}


def dedupe_rows(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows equal in every column collapse to one (NULL = NULL, NaN = NaN).

    With ``keep``, only these columns are returned.  All columns still decide what is a repeat, but as digests,
    so the others need not be shuffled.

    Rows are dealt to their partitions first.  Repeats are few, so looking for them in the files' own
    partitions would only hold every wide row of a large file in one task's memory.  There are as many
    partitions as it takes for each to hold about ``TASK_ROWS`` rows.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))
    if keep is None:
        return df.repartition(tasks, *[F.col(f"`{c}`") for c in df.columns]).dropDuplicates()
    digests = row_digests(df)
    narrow = df.select(*[F.col(f"`{c}`") for c in keep], *[digest.alias(name) for name, digest in digests.items()])
    return narrow.repartition(tasks, *digests).dropDuplicates().drop(*digests)


def filter_valid_coords(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    return df.filter(valid_coordinates(F.col(lat), F.col(lon)))


def parse_dates(df: DataFrame, columns: tuple[str, ...] = DATE_COLUMNS) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_timestamp_text(F.col(c)) for c in present})


def null_negatives(df: DataFrame, columns: tuple[str, ...] = DEATH_COLUMNS) -> DataFrame:
    """Negative (and NaN) counts become NULL."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.when(finite(F.col(c)) & (F.col(c) >= 0), F.col(c)) for c in present})


def trim_text(df: DataFrame, columns: tuple[str, ...] = TEXT_COLUMNS) -> DataFrame:
    """Strip Unicode white space at both ends of the category columns; NULL stays NULL."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: trim_unicode(F.col(c).cast("string")) for c in present})


def fill_from_column(df: DataFrame, target: str = "date_end", source: str = "date_start") -> DataFrame:
    if target not in df.columns:
        return df
    return df.withColumn(target, F.coalesce(F.col(target), F.col(source)))


def fill_constant(df: DataFrame, columns: tuple[str, ...] = DEATH_COLUMNS, value: float = 0.0) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    return df.na.fill(value, subset=present) if present else df


def drop_missing_required(df: DataFrame, columns: tuple[str, ...] = ("latitude", "longitude", "date_start")) -> DataFrame:
    return df.na.drop("any", subset=[c for c in columns if c in df.columns])


@dataclass
class CleaningCounts:
    """Row counts gathered while the cleaned table is computed.

    The counts come from :meth:`DataFrame.observe`, so they cost no extra pass;
    they are available once an action on the cleaned table has finished.
    """

    raw: Observation
    distinct: Observation
    valid: Observation
    kept: Observation

    def as_dict(self) -> dict[str, int]:
        # An empty input can leave a metric unset.
        raw, distinct, valid, kept = (
            o.get.get("rows") or 0 for o in (self.raw, self.distinct, self.valid, self.kept))
        return {
            "duplicate": raw - distinct,
            "invalid_coordinates": distinct - valid,
            "missing_start": valid - kept,
            "kept": kept,
        }


def clean_events_observed(raw: DataFrame) -> tuple[DataFrame, CleaningCounts]:
    """Clean raw events and observe how many rows each rule removes."""
    df = normalize_columns(raw)
    require_columns(df)
    counts = CleaningCounts(*(Observation(n) for n in ("raw", "distinct", "valid", "kept")))
    df = df.observe(counts.raw, F.count(F.lit(1)).alias("rows"))
    df = df.dropDuplicates().observe(counts.distinct, F.count(F.lit(1)).alias("rows"))
    df = filter_valid_coords(df).observe(counts.valid, F.count(F.lit(1)).alias("rows"))
    df = parse_dates(df)
    df = null_negatives(df)
    df = trim_text(df)
    df = fill_from_column(df)
    df = fill_constant(df)
    df = drop_missing_required(df).observe(counts.kept, F.count(F.lit(1)).alias("rows"))
    return df, counts


def clean_events(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleaned events: one row per distinct raw row with valid coordinates and a start date.

    ``keep`` names the columns to return, by default all; latitude, longitude and date_start must be among them.

    A pure plan without observed metrics, so that Spark can reuse one
    exchange of it wherever a job reads the cleaned events more than once
    (the cap, the month range and the aggregate of the panel all do).
    :func:`clean_events_observed` is the variant that reports the counts.
    """
    df = normalize_columns(raw)
    require_columns(df)
    df = filter_valid_coords(dedupe_rows(df, keep))
    df = parse_dates(df)
    df = null_negatives(df)
    df = trim_text(df)
    df = fill_from_column(df)
    df = fill_constant(df)
    return drop_missing_required(df)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows removed per cleaning rule, plus the rows kept; the four counts sum to the input.

    One shuffle: rows are grouped on every column to count copies, and each
    distinct row is then tested once.
    """
    df = normalize_columns(raw)
    require_columns(df)
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    valid = valid_coordinates(F.col("latitude"), F.col("longitude"))
    has_start = parse_timestamp_text(F.col("date_start")).isNotNull()
    totals = copies.agg(
        (F.sum("_copies") - F.count(F.lit(1))).alias("duplicate"),
        F.count_if(~valid).alias("invalid_coordinates"),
        F.count_if(valid & ~has_start).alias("missing_start"),
        F.count_if(valid & has_start).alias("kept"),
    )
    reasons = ("duplicate", "invalid_coordinates", "missing_start", "kept")
    stack = ", ".join(f"'{r}', coalesce(`{r}`, 0L)" for r in reasons)
    return totals.selectExpr(f"stack({len(reasons)}, {stack}) AS (reason, rows)")
