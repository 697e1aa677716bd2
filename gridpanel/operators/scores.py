"""Feature scores against a class column: Kendall tau-b, chi-square, mutual information, k best.

Every score here depends on the rows only through the counts of distinct
value combinations, so the training rows are first reduced by one hash
aggregate to ``(features..., y, rows)``.  That table is bounded by the
number of distinct combinations (small for levelled features), and all
pairwise work, including the quadratic concordance count of Kendall's tau,
runs on it instead of on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EULER_GAMMA = 0.5772156649015329


def combination_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of ``columns`` with their row counts (NULL is a value)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))


def _pairs_long(combos: DataFrame, columns: list[str], pairs: list[tuple[str, str]]) -> DataFrame:
    """(a, b, x, y, rows) for every listed pair over the combination table, NULLs dropped."""
    structs = [
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"),
                 F.col(b).cast("double").alias("y"))
        for a, b in pairs
    ]
    long = combos.select(F.explode(F.array(*structs)).alias("p"), "rows").select("p.*", "rows")
    long = long.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return long.groupBy("a", "b", "x", "y").agg(F.sum("rows").alias("n"))


def kendall_tau_b(combos: DataFrame, columns: list[str], pairs: list[tuple[str, str]]) -> DataFrame:
    """Kendall tau-b per pair on pairwise complete rows: (a, b, tau, rows).

    Concordant minus discordant pairs come from a self-join of each pair's
    contingency cells, tie corrections from its margins.  tau is NULL when
    either column is constant on the complete rows or fewer than two rows
    remain.
    """
    cells = _pairs_long(combos, columns, pairs)
    l = cells.alias("l")
    r = cells.alias("r")
    joined = l.join(r, (F.col("l.a") == F.col("r.a")) & (F.col("l.b") == F.col("r.b"))
                    & (F.col("l.x") < F.col("r.x")) & (F.col("l.y") != F.col("r.y")))
    sign = F.when(F.col("l.y") < F.col("r.y"), 1).otherwise(-1)
    s = joined.groupBy(F.col("l.a").alias("a"), F.col("l.b").alias("b")).agg(
        F.sum(sign * F.col("l.n") * F.col("r.n")).alias("s")
    )
    tot = cells.groupBy("a", "b").agg(F.sum("n").alias("rows"))
    tx = cells.groupBy("a", "b", "x").agg(F.sum("n").alias("t")).groupBy("a", "b").agg(
        F.sum(F.col("t") * (F.col("t") - 1) / 2).alias("ties_x"), F.count(F.lit(1)).alias("nx"))
    ty = cells.groupBy("a", "b", "y").agg(F.sum("n").alias("t")).groupBy("a", "b").agg(
        F.sum(F.col("t") * (F.col("t") - 1) / 2).alias("ties_y"), F.count(F.lit(1)).alias("ny"))
    j = tot.join(tx, ["a", "b"]).join(ty, ["a", "b"]).join(s, ["a", "b"], "left")
    n = F.col("rows").cast("double")
    n0 = n * (n - 1) / 2
    denom = F.sqrt((n0 - F.col("ties_x")) * (n0 - F.col("ties_y")))
    tau = F.when((F.col("nx") < 2) | (F.col("ny") < 2) | (F.col("rows") < 2), F.lit(None).cast("double")) \
        .otherwise(F.coalesce(F.col("s"), F.lit(0)).cast("double") / denom)
    tau = F.when(F.col("a") == F.col("b"), F.when(F.col("rows") > 0, F.lit(1.0))).otherwise(tau)
    return j.select("a", "b", tau.alias("tau"), F.col("rows").cast("bigint").alias("rows"))


def kendall_matrix(combos: DataFrame, columns: list[str]) -> DataFrame:
    """tau-b for every ordered pair of ``columns``, diagonal included; symmetric by construction.

    ``combos`` is the combination table of :func:`combination_counts`.
    """
    upper = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    t = kendall_tau_b(combos, columns, upper)
    spark = combos.sparkSession
    names = spark.createDataFrame(
        [(a, b) for a in columns for b in columns], "a string, b string"
    )
    mirror = t.select(F.col("b").alias("a"), F.col("a").alias("b"), "tau", "rows").filter(F.col("a") != F.col("b"))
    full = t.unionByName(mirror)
    return F.broadcast(names).join(full, ["a", "b"], "left").select(
        "a", "b", "tau", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def strong_pairs(matrix: DataFrame, columns: list[str], threshold: float = 0.65) -> DataFrame:
    """Unordered pairs of different columns, a before b in ``columns``, with |tau| >= threshold."""
    pos = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    return matrix.filter(
        (pos[F.col("a")] < pos[F.col("b")]) & (F.abs("tau") >= threshold)
    ).select("a", "b", "tau")


def chi2_scores(combos: DataFrame, features: list[str], y: str) -> DataFrame:
    """Per feature: Σ_k (O_k − E_k)² / E_k with O_k the feature's sum over class k.

    E_k = (rows of k / all rows) × the feature's total; NULL values count as
    0 and a feature summing to 0 scores NULL.
    """
    by_class = combos.groupBy(y).agg(
        F.sum("rows").alias("_nk"),
        *[F.sum(F.coalesce(F.col(f).cast("double"), F.lit(0.0)) * F.col("rows")).alias(f) for f in features],
    )
    long = by_class.unpivot([y, "_nk"], features, "feature", "obs")
    w = Window.partitionBy("feature")
    total = F.sum("obs").over(w)
    n = F.sum("_nk").over(w)
    exp = F.col("_nk") / n * total
    terms = long.select("feature", "obs", exp.alias("exp"), total.alias("total"))
    g = terms.groupBy("feature").agg(
        F.sum(F.when(F.col("exp") != 0, (F.col("obs") - F.col("exp")) ** 2 / F.col("exp"))).alias("chi2"),
        F.first("total").alias("total"),
    )
    return _with_position(g.select("feature", F.when(F.col("total") != 0, F.col("chi2")).alias("chi2")), features)


def mutual_info_discrete(combos: DataFrame, features: list[str], y: str) -> DataFrame:
    """Exact mutual information in nats between each feature's values (NULL one value) and y."""
    structs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features]
    long = combos.select(F.explode(F.array(*structs)).alias("p"), y, "rows").select("p.*", y, "rows")
    joint = long.groupBy("feature", "v", y).agg(F.sum("rows").alias("n"))
    by_f = Window.partitionBy("feature")
    by_v = Window.partitionBy("feature", "v")
    by_y = Window.partitionBy("feature", y)
    n = F.sum("n").over(by_f)
    nv = F.sum("n").over(by_v)
    ny = F.sum("n").over(by_y)
    t = joint.select("feature", (F.col("n") / n * F.log(F.col("n") * n / (nv * ny))).alias("t"))
    g = t.groupBy("feature").agg(F.greatest(F.sum("t"), F.lit(0.0)).alias("mi"))
    return _with_position(g, features)


def digamma_int(n: Column) -> Column:
    """ψ(n) for positive integers: harmonic sums below 8, the asymptotic series above."""
    small = F.lit(None).cast("double")
    h = 0.0
    table = []
    for k in range(1, 8):
        table.append((k, -EULER_GAMMA + h))
        h += 1.0 / k
    expr = None
    for k, v in table:
        expr = F.when(n == k, F.lit(v)) if expr is None else expr.when(n == k, F.lit(v))
    x = n.cast("double")
    series = F.log(x) - 1 / (2 * x) - 1 / (12 * x * x) + 1 / (120 * x ** 4) - 1 / (252 * x ** 6)
    return expr.otherwise(series) if expr is not None else small


def mutual_info_knn(combos: DataFrame, features: list[str], y: str, k: int = 3) -> DataFrame:
    """Nearest-neighbour estimate of I(feature; y) for a continuous feature and discrete y (Ross 2014).

    For each row of class c: d = distance to its k-th nearest other row of
    class c along the feature; m = rows of any class within d, itself
    excluded.  I = ψ(N) − ⟨ψ(N_c)⟩ + ⟨ψ(k)⟩ − ⟨ψ(m)⟩, floored at 0.  Where d is
    0 because many rows share a value, k is the number of other rows of the
    class at that value.  A class with at most k rows uses all its other rows;
    a class of one row has no neighbour and is left out.  Rows sharing a value share d and m, so the work runs on
    (feature, class, value, count) rows taken from the combination table:
    the distance search joins each distinct value with the distinct values
    of its class, never rows with rows.
    """
    structs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features]
    long = combos.select(F.explode(F.array(*structs)).alias("p"), F.col(y).alias("y"), "rows").select(
        "p.*", "y", "rows")
    vals = long.filter(F.col("v").isNotNull() & F.col("y").isNotNull()).groupBy("feature", "y", "v").agg(
        F.sum("rows").alias("c"))
    size = vals.groupBy("feature", "y").agg(F.sum("c").alias("n_y"))
    vals = vals.join(size, ["feature", "y"]).filter(F.col("n_y") > 1)
    a = vals.alias("a")
    b = vals.select("feature", "y", F.col("v").alias("v2"), F.col("c").alias("c2"))
    pairs = a.join(b, ["feature", "y"]).withColumn("dist", F.abs(F.col("v") - F.col("v2")))
    # Neighbours of a row: the others at its own value, then the rows at other values by distance.
    pairs = pairs.withColumn("cnt", F.when(F.col("dist") == 0, F.col("c2") - 1).otherwise(F.col("c2")))
    run = Window.partitionBy("feature", "y", "v").orderBy("dist").rowsBetween(Window.unboundedPreceding, 0)
    pairs = pairs.withColumn("cum", F.sum("cnt").over(run))
    wanted = F.least(F.lit(k), F.col("n_y") - 1)
    kth = pairs.filter(F.col("cum") >= wanted).groupBy("feature", "y", "v").agg(F.min("dist").alias("d"))
    allv = vals.groupBy("feature", "v").agg(F.sum("c").alias("c_all"))
    q = vals.join(kth, ["feature", "y", "v"])
    within = q.alias("q").join(
        allv.select("feature", F.col("v").alias("w"), "c_all"), "feature"
    ).filter(F.abs(F.col("w") - F.col("v")) <= F.col("d"))
    m = within.groupBy("feature", "y", "v", "c", "n_y", "d").agg((F.sum("c_all") - 1).alias("m"))
    n_total = vals.groupBy("feature").agg(F.sum("c").alias("N"))
    t = m.join(n_total, "feature")
    used = F.when(F.col("d") == 0, F.col("c") - 1).otherwise(wanted)
    g = t.groupBy("feature").agg(
        F.first("N").alias("N"),
        (F.sum(F.col("c") * digamma_int(used)) / F.sum("c")).alias("psi_k"),
        (F.sum(F.col("c") * digamma_int(F.col("n_y"))) / F.sum("c")).alias("psi_ny"),
        (F.sum(F.col("c") * digamma_int(F.col("m"))) / F.sum("c")).alias("psi_m"),
    )
    mi = digamma_int(F.col("N")) - F.col("psi_ny") + F.col("psi_k") - F.col("psi_m")
    return _with_position(g.select("feature", F.greatest(mi, F.lit(0.0)).alias("mi")), features)


def _with_position(df: DataFrame, features: list[str]) -> DataFrame:
    pos = df.sparkSession.createDataFrame([(f, i + 1) for i, f in enumerate(features)], "feature string, position int")
    cols = [c for c in df.columns if c != "feature"]
    return F.broadcast(pos).join(df, "feature", "left").select("feature", "position", *cols)


def select_k_best(scores: DataFrame, k: int, score: str = "score") -> DataFrame:
    """Add ``selected``: the top ``k`` by score, NULL scores last, ties won by the later position.

    ``k`` is clamped to the number of features.  The ranking window holds
    one row per feature.
    """
    w = Window.orderBy(F.col(score).desc_nulls_last(), F.col("position").desc())
    return scores.withColumn("selected", F.row_number().over(w) <= F.lit(k))
