"""From raw documents to token ids: drop toxic texts, near copies and repeated lines, guard the benchmark, tokenize.

Every stage takes (spark, docs, folder of the tables) and works on what the one before it kept.  All but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.llm import decontamination, repeated_lines, simhash, tokenization, toxicity
from gridpanel.session import materialize
from gridpanel.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifier accepts."""
    models = toxicity.trained_models(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, *models).where(F.col("found.score") < toxicity.THRESHOLD).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.keep_one(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document holds; a stored text length follows the text."""
    kept = repeated_lines.without_repeats(docs)
    lengths = {c: F.length("text").cast(kept.schema[c].dataType) for c in kept.columns if c == "n_chars"}
    return kept.withColumns(lengths)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without benchmark passages."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids."""
    return tokenization.token_ids(docs, tokenization.word_tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_lines", cut_repeated_lines),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, writing each one's result before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
