"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves to the smallest node of its neighbourhood."""
    both = links.unionByName(links.selectExpr("b AS a", "a AS b"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).selectExpr("a", "least(a, low) AS low")
    return both.where("b > a").join(least, "a").selectExpr("b AS a", "low AS b")


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours all move to the smallest of them."""
    down = links.selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(least, "a").selectExpr("b AS a", "low AS b")
    return moved.unionByName(least.selectExpr("a", "low AS b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node that ``links`` (``a``, ``b``) name and that is not itself a root.

    The root is the smallest node of the component.  Self-links and repeats are ignored; without links
    the result is empty.  The number of passes grows with the logarithm of the longest chain, and each
    pass is written to the shared folder, so a lost executor never sends the job back to the start.
    """
    tidy = lambda df: df.where("a <> b").distinct()
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = materialize(tidy(links), "components")
    before = state(links)
    while before[0]:
        links = materialize(tidy(_small_star(tidy(_large_star(links)))), "components")
        after = state(links)
        if after == before:
            break
        before = after
    return links.selectExpr("a AS node", "b AS root")
