"""Headed CSV tables: reading with a list of missing-value tokens and type inference.

Spark's CSV reader accepts a single ``nullValue`` token.  Exports written by
data-frame tools use a whole list of tokens for a missing cell, and infer
column types only after those cells are gone.  :func:`read_csv_table`
reads every field as text, turns whole-cell tokens into NULL, then infers
each column's type from the remaining values in one aggregate pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Whole-cell texts that the common data-frame CSV reader takes as a missing value.
DEFAULT_NA_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_csv_text(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Every field as its exact text, white space kept; only an empty field is NULL.

    A quoted field may hold commas, doubled quotes and line ends.
    """
    return (
        spark.read.option("header", str(header).lower())
        .option("inferSchema", "false")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def null_tokens(df: DataFrame, tokens: tuple[str, ...] = DEFAULT_NA_TOKENS) -> DataFrame:
    """Cells whose whole text is one of ``tokens`` become NULL."""
    return df.select(*[F.when(~F.col(c).isin(*tokens), F.col(c)).alias(c) for c in df.columns])


def infer_types(df: DataFrame) -> DataFrame:
    """Cast text columns to bigint or double when every non-NULL value is such a number.

    One aggregate pass tests all columns at once; a column without values
    stays text.
    """
    checks = []
    for i, c in enumerate(df.columns):
        v = F.col(c)
        checks += [
            F.bool_and(F.when(v.isNotNull(), v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull())).alias(f"i{i}"),
            F.bool_and(F.when(v.isNotNull(), v.rlike(DECIMAL_PATTERN))).alias(f"d{i}"),
        ]
    row = df.agg(*checks).collect()[0]
    cols = []
    for i, c in enumerate(df.columns):
        if row[f"i{i}"]:
            cols.append(F.col(c).cast("bigint").alias(c))
        elif row[f"d{i}"]:
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def read_csv_table(spark: SparkSession, path: str, header: bool = True,
                   na_tokens: tuple[str, ...] = DEFAULT_NA_TOKENS) -> DataFrame:
    """A headed CSV table with missing-value tokens as NULL and inferred column types."""
    return infer_types(null_tokens(read_csv_text(spark, path, header), na_tokens))


# A text that never occurs in a cell: set as the reader's NULL token, only an
# unquoted empty field maps to it, so a quoted empty field stays an empty string.
_NO_TOKEN = "\ue000"


def read_csv_with_schema(spark: SparkSession, path: str, schema, header: bool = True) -> DataFrame:
    """A headed CSV table under a given schema, as written by ``write_csv``.

    White space is kept; an unquoted empty field is NULL and a quoted empty
    field the empty string, so every cell reads back as it was written.
    """
    return (
        spark.read.schema(schema).option("header", str(header).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", _NO_TOKEN)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )
