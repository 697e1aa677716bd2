"""A next-month severity classifier on the stencil features, and its predictions as a heat map.

Multinomial logistic regression from Spark ML, fitted on the train frames of
the stencil training set with class weights inversely proportional to class
frequency (level 0 dominates the grid).  Test frames are scored and every
prediction is mapped to the heat map's named, coloured levels.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.labels import level_colour, level_name
from gridpanel.plans.heatmap import stencil_rows
from gridpanel.session import materialize

FEATURES = ["c", "n", "s", "e", "w", "pop_density", "gdp_per_head"]


def prepared(stencil: DataFrame) -> DataFrame:
    """Stencil rows with the integer target level, missing features as 0 and assembled features."""
    rows = stencil.withColumn("y", F.round(F.col("target") * 3).cast("int")).na.fill(0.0, subset=FEATURES)
    rows = rows.filter(F.col("y").isNotNull())
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def class_weights(train: DataFrame) -> DataFrame:
    """Per level: total rows / (classes × rows of the level), so each level weighs the same in total."""
    counts = train.groupBy("y").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("t"), F.count(F.lit(1)).alias("k"))
    return counts.crossJoin(F.broadcast(total)).select("y", (F.col("t") / (F.col("k") * F.col("n"))).alias("weight"))


def fit_and_predict(stencil: DataFrame, max_iter: int = 30):
    """(fitted model, test-frame predictions with actual level, prediction and its probability)."""
    rows = materialize(prepared(stencil).select("split", "frame", "grid_r", "grid_c", "y", "features"),
                       "classifier_rows")
    train = rows.filter(F.col("split") == "train")
    train = train.join(F.broadcast(class_weights(train)), "y")
    model = LogisticRegression(featuresCol="features", labelCol="y", weightCol="weight",
                               family="multinomial", maxIter=max_iter).fit(train)
    scored = model.transform(rows.filter(F.col("split") == "test"))
    pred = F.col("prediction").cast("int")
    prob = F.element_at(vector_to_array(F.col("probability")), pred + 1)
    out = scored.select(
        "frame", "grid_r", "grid_c", F.col("y").alias("actual"), pred.alias("predicted"),
        prob.alias("probability"), level_name(pred).alias("level_name"), level_colour(pred).alias("colour"),
    )
    return model, out


def next_month_level_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted next-frame level of every cell in every test frame, as named, coloured heat-map rows."""
    return fit_and_predict(stencil_rows(spark, root))[1]
