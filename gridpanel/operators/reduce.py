"""Principal components from one aggregate pass.

The covariance of p features needs only n, the p sums and the p(p+1)/2 sums
of products, which every partition accumulates for its own rows; the p × p
result is a fitted statistic small enough for the driver, where its
eigen-decomposition takes microseconds.  Rows are then projected in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PCAModel:
    features: tuple[str, ...]
    mean: np.ndarray
    components: np.ndarray  # one row per component, unit length
    eigenvalues: np.ndarray
    variance_ratio: np.ndarray
    n_train: int

    def loadings(self, spark) -> DataFrame:
        """(component, feature, loading, eigenvalue, variance_ratio), components from 1."""
        rows = [
            (k + 1, f, float(self.components[k, j]), float(self.eigenvalues[k]), float(self.variance_ratio[k]))
            for k in range(self.components.shape[0]) for j, f in enumerate(self.features)
        ]
        return spark.createDataFrame(
            rows, "component int, feature string, loading double, eigenvalue double, variance_ratio double"
        )

    def transform(self, df: DataFrame, keys: list[str], prefix: str = "pc") -> DataFrame:
        """Keys plus ``pc1 … pck``: each row centred by the train means and projected; NULL if a feature is missing.

        A batch of rows is projected as one matrix product.  Written out as column expressions, the
        k × p products of a row make a method too long for the JVM to compile.
        """
        features, mean, weights = list(self.features), self.mean, self.components.T
        names = [*keys, *[f"{prefix}{k + 1}" for k in range(weights.shape[1])]]

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in features])
                scores = np.ascontiguousarray(((rows - mean) @ weights).T)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(k) for k in keys], *[pa.array(s, from_pandas=True) for s in scores]], names)

        types = df.select(*keys).schema
        for name in names[len(keys):]:
            types = types.add(name, "double")
        return df.select(*keys, *[F.col(f).cast("double").alias(f) for f in features]).mapInArrow(project, types)

    def as_dict(self) -> dict:
        return {
            "features": list(self.features), "mean": self.mean.tolist(),
            "components": self.components.tolist(), "eigenvalues": self.eigenvalues.tolist(),
            "variance_ratio": self.variance_ratio.tolist(), "n_train": self.n_train,
        }


# Aggregate expressions per pass.  Spark stops generating code for an
# aggregate with more than 100 output fields, so the p(p+1)/2 products are
# summed in passes of at most this many terms instead of one wide pass.
TERMS_PER_PASS = 60


def covariance(train: DataFrame, features: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, mean vector, sample covariance matrix) of ``features``.

    The first pass takes n and the sums, later passes the sums of products
    about the means (so no precision is lost to cancellation), a bounded
    number of terms per pass.
    """
    p = len(features)
    first = train.agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(f)).alias(f"s{i}") for i, f in enumerate(features)])
    row = first.collect()[0]
    n = int(row["n"])
    mean = np.array([(row[f"s{i}"] or 0.0) / max(n, 1) for i in range(p)], dtype=float)
    centred = [F.col(f) - F.lit(float(mean[i])) for i, f in enumerate(features)]
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    prod = np.zeros((p, p))
    for start in range(0, len(pairs), TERMS_PER_PASS):
        chunk = pairs[start:start + TERMS_PER_PASS]
        r = train.agg(*[F.sum(centred[i] * centred[j]).alias(f"p{i}_{j}") for i, j in chunk]).collect()[0]
        for i, j in chunk:
            prod[i, j] = prod[j, i] = r[f"p{i}_{j}"] or 0.0
    cov = prod / max(n - 1, 1)
    return n, mean, cov


def fit_pca(train: DataFrame, features: list[str], n_components: int = 20) -> PCAModel:
    """Components of the train covariance (divisor n − 1), largest eigenvalue first.

    ``n_components`` is clamped to the number of features.  Each component
    is signed so that its loading of largest absolute value is positive.
    """
    k = min(n_components, len(features))
    n, mean, cov = covariance(train, features)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals = np.clip(vals[order], 0.0, None)
    vecs = vecs[:, order].T
    for r in range(vecs.shape[0]):
        j = int(np.argmax(np.abs(vecs[r])))
        if vecs[r, j] < 0:
            vecs[r] = -vecs[r]
    total = vals.sum()
    ratio = vals / total if total > 0 else np.zeros_like(vals)
    return PCAModel(tuple(features), mean, vecs[:k], vals[:k], ratio[:k], n)
