"""Class balancing by seeded draws that do not depend on partitioning.

Every random choice is a hash of the row's keys and the seed, so a rerun
with the same seed draws the same rows however the data is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def uniform(seed: int, *cols: Column | str) -> Column:
    """A number in [0, 1) from a 64-bit hash of ``cols`` and ``seed``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52)))


def label_counts(df: DataFrame, label: str = "label") -> dict:
    return {r[label]: int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def by_label(label: str, values: dict, default: int = 0) -> Column:
    """The entry of ``values`` for each row's label."""
    found = F.lit(default)
    for k, v in values.items():
        found = F.when(F.col(label).eqNullSafe(F.lit(k)), F.lit(v)).otherwise(found)
    return found


def mark_first(df: DataFrame, keys: list[str], wanted: dict, counts: dict, label: str = "label",
               seed: int = DEFAULT_SEED, keep_others: bool = True, slice_rows: int = 100_000) -> DataFrame:
    """Add ``_first``: is the row among the first ``wanted[label]`` ones of its label, in seeded hash order?

    Each label's hash range is cut into slices of about ``slice_rows`` rows.  Counts per slice tell in which
    one the last wanted row lies, and rows are ordered within their slice only, so no task sees a whole label.
    Without ``keep_others`` only the first ones are returned, and later slices are not even shuffled.
    """
    slices = by_label(label, {k: max(1, n // slice_rows) for k, n in counts.items()}, 1)
    placed = df.withColumn("_u", uniform(seed, *keys)).withColumn("_slice", F.floor(F.col("_u") * slices).cast("int"))
    so_far = F.sum("_in").over(Window.partitionBy(label).orderBy("_slice"))
    sizes = placed.groupBy(label, "_slice").agg(F.count(F.lit(1)).alias("_in")).withColumn("_so_far", so_far)
    left = by_label(label, wanted) - (F.col("_so_far") - F.col("_in"))
    ends = sizes.withColumn("_left", left).where((F.col("_left") > 0) & (F.col("_left") <= F.col("_in"))).collect()
    end = by_label(label, {r[label]: r["_slice"] for r in ends}, -1)
    left = by_label(label, {r[label]: r["_left"] for r in ends})
    if not keep_others:
        placed = placed.where(F.col("_slice") <= end)
    rank = F.row_number().over(Window.partitionBy(label, "_slice").orderBy("_u", *keys))
    marked = placed.withColumn("_rank", rank).withColumn(
        "_first", (F.col("_slice") < end) | ((F.col("_slice") == end) & (F.col("_rank") <= left)))
    return (marked if keep_others else marked.where("_first")).drop("_u", "_slice", "_rank")


def undersample(df: DataFrame, keys: list[str], label: str = "label", seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly m rows of every label, m the smallest label's count, drawn without replacement.

    The first m rows of each label in seeded hash order of their keys are kept.
    """
    counts = label_counts(df, label)
    if not counts:
        return df
    m = min(counts.values())
    return mark_first(df, keys, {k: m for k in counts}, counts, label, seed, keep_others=False).drop("_first")


def oversample_quotas(df: DataFrame, keys: list[str], label: str = "label", seed: int = DEFAULT_SEED) -> tuple[DataFrame, int]:
    """Rows of the labels below the majority count m, each with the number of synthetic rows it seeds.

    A label with n rows needs m − n synthetic rows; every row seeds
    ``(m − n) div n`` of them and the first ``(m − n) mod n`` rows in seeded
    hash order seed one more.  Returns (rows with ``_quota``, m).
    """
    counts = label_counts(df, label)
    m = max(counts.values())
    minor = {k: n for k, n in counts.items() if n < m}
    if not minor:
        return df.limit(0).withColumn("_quota", F.lit(0)), m
    rows = df.filter(F.col(label).isin(*minor))
    marked = mark_first(rows, keys, {k: (m - n) % n for k, n in minor.items()}, minor, label, seed)
    quota = by_label(label, {k: (m - n) // n for k, n in minor.items()}) + F.col("_first").cast("int")
    return marked.withColumn("_quota", quota.cast("int")).drop("_first"), m


def interpolate(base: DataFrame, neighbours: DataFrame, keys: list[str], features: list[str],
                label: str = "label", k: int = 5, seed: int = DEFAULT_SEED, slice_slots: int = 10_000) -> DataFrame:
    """Synthetic rows ``x + u·(y − x)`` for every seeded slot of every base row.

    ``base`` has keys, label, features and ``_quota``; ``neighbours`` has
    (keys, rank, nb keys) for up to ``k`` same-label neighbours per row.
    Each slot draws one neighbour rank and one u from seeded hashes.

    Every base row takes its neighbours' features along, so the synthetic rows, far more than the base rows,
    are made where they stay.  Slots are dealt in stretches of ``slice_slots``: a rare label's rows seed very many.
    """
    nb_keys = [f"nb_{c}" for c in keys]
    partner = base.select(*[F.col(c).alias(n) for c, n in zip(keys, nb_keys)], F.struct(*features).alias("_y"))
    near = neighbours.where(F.col("rank") <= k).join(partner, nb_keys).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("rank", "_y"))).alias("_near"))
    parts = int(base.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretches = base.where(F.col("_quota") > 0).join(near, keys).withColumn(
        "_from", F.explode(F.sequence(F.lit(0), F.col("_quota") - 1, F.lit(slice_slots)))).repartition(parts, *keys, "_from")
    last = F.least(F.col("_from") + slice_slots, F.col("_quota")) - 1
    slots = stretches.withColumn("_slot", F.explode(F.sequence(F.col("_from"), last)))
    pick = (F.floor(uniform(seed, *keys, "_slot", F.lit("rank")) * F.size("_near")) + 1).cast("int")
    drawn = slots.withColumn("_y", F.element_at("_near", pick)["_y"]).withColumn("_u", uniform(seed, *keys, "_slot", F.lit("u")))
    return drawn.select(
        *keys, label, F.lit(True).alias("is_synthetic"),
        *[(F.col(f) + F.col("_u") * (F.col("_y")[f] - F.col(f))).alias(f) for f in features],
    )
