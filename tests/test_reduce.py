"""Principal components against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from gridpanel.operators.reduce import fit_pca


def test_components_and_projections_match_numpy(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(400, 4)) @ np.diag([5.0, 2.0, 1.0, 0.2]) @ rng.normal(size=(4, 4)) + [10, -3, 0, 1]
    names = ["a", "b", "c", "d"]
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(x)], "k int, a double, b double, c double, d double")
    model = fit_pca(df, names, 3)

    centred = x - x.mean(axis=0)
    _, singular, directions = np.linalg.svd(centred, full_matrices=False)
    directions *= np.sign(directions[np.arange(4), np.abs(directions).argmax(axis=1)])[:, None]
    variances = singular ** 2 / 399
    assert model.eigenvalues == pytest.approx(variances[:3], rel=1e-9)
    assert model.variance_ratio == pytest.approx(variances[:3] / variances.sum(), rel=1e-9)
    assert np.allclose(model.components, directions[:3], atol=1e-8)
    loadings = {(r.component, r.feature): r.loading for r in model.loadings(spark).collect()}
    assert loadings[2, "c"] == pytest.approx(directions[1, 2], abs=1e-8) and len(loadings) == 12

    projected = model.transform(df, ["k"]).orderBy("k").collect()
    assert np.allclose([[r.pc1, r.pc2, r.pc3] for r in projected], centred @ directions[:3].T, atol=1e-7)
    missing = spark.createDataFrame([(1, None, 1.0, 1.0, 1.0)], df.schema)
    assert tuple(model.transform(missing, ["k"]).first()) == (1, None, None, None)
