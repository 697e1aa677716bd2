"""k nearest neighbours by Euclidean distance within groups of rows, exact or approximate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.operators.box_search import k_nearest


def knn(df: DataFrame, keys: list[str], features: list[str], k: int = 5, by: list[str] | None = None,
        exact: bool = True) -> DataFrame:
    """(by..., keys..., rank, nb_keys..., distance): the k nearest other rows of every row of the same ``by`` group.

    ``exact`` gives the true k nearest (ties to the smaller neighbour keys); otherwise true distances to rows
    of the same block, see :func:`gridpanel.operators.box_search.k_nearest`.  Each group is searched on its own,
    so ``by`` suits a few classes, such as labels.
    """
    if not by:
        return k_nearest(df, keys, features, k, decimals=None, exact=exact)
    kinds = df.select(*by).schema
    groups = df.select(*by).dropna().distinct().orderBy(*by).collect()  # a row a class
    if not groups:
        return k_nearest(df.limit(0), keys, features, k, decimals=None).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in kinds], "*")
    found = []
    for group in groups:
        own = reduce(lambda a, b: a & b, [F.col(c) == F.lit(group[c]) for c in by])
        near = k_nearest(df.where(own), keys, features, k, decimals=None, exact=exact)
        found.append(near.select(*[F.lit(group[f.name]).cast(f.dataType).alias(f.name) for f in kinds], "*"))
    return reduce(DataFrame.unionByName, found)
