"""Order statistics found without ordering a whole group in one task."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpanel.operators import balance
from gridpanel.operators.profile import exact_quantiles


def test_quantiles_of_uneven_groups_with_ties(spark):
    rng = np.random.default_rng(3)
    groups = {"few": [4.0], "ties": [1.0] * 500 + [2.0] * 499, "wide": list(rng.lognormal(0, 4, 3000)),
              "rounded": list(np.round(rng.normal(0, 1, 2001), 1))}
    long = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs] + [("none", None)],
                                 "g string, value double")
    probs = (0.0, 0.25, 0.5, 0.99, 1.0)
    found = {r.g: r for r in exact_quantiles(long, ["g"], probs).collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        assert found[g].n == len(values)
        assert [found[g][f"q{i}"] for i in range(5)] == pytest.approx(list(np.quantile(values, probs)), rel=1e-12)


@pytest.mark.parametrize("slice_rows", [1, 7, 100_000])
def test_first_rows_in_hash_order_do_not_depend_on_slices(spark, slice_rows):
    sizes = {0: 300, 1: 40, None: 5, 3: 1}
    wanted = {0: 123, 1: 40, None: 2, 3: 0}
    df = spark.createDataFrame([(i, k) for k, n in sizes.items() for i in range(n)], "k int, label int")
    hashed = df.withColumn("u", balance.uniform(9, "k")).orderBy("u", "k").collect()
    expected = {(r.k, r.label) for k in sizes for r in [r for r in hashed if r.label == k][:wanted[k]]}
    marked = balance.mark_first(df, ["k"], wanted, sizes, seed=9, slice_rows=slice_rows)
    assert marked.count() == 346 and {(r.k, r.label) for r in marked.where("_first").collect()} == expected
    only = balance.mark_first(df, ["k"], wanted, sizes, seed=9, keep_others=False, slice_rows=slice_rows)
    assert {(r.k, r.label) for r in only.collect()} == expected


def test_repeated_rows_fill_a_label_exactly(spark):
    df = spark.createDataFrame([(1, 0)] * 9 + [(2, 1)] * 4, "k int, label int")
    kept = balance.undersample(df, ["k"], "label")
    assert {r.label: r.n for r in kept.groupBy("label").agg(F.count("*").alias("n")).collect()} == {0: 4, 1: 4}
