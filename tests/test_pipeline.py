"""The training pipeline: oversampling, fitting, scoring, saving and reloading."""

import os
import tempfile

import numpy as np
import pytest
from flowsieve.operators import features as FT

COLS = ["a", "b", "c", "d", "e"]


def _planted(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    y = (rng.random(n) < 0.25).astype(int)
    x = rng.normal(size=(n, 5))
    x[:, 0] += 2.5 * y
    x[:, 1] = x[:, 0] * 2.0 + 0.001 * rng.normal(size=n)  # near copy, dropped by the filter
    x[:, 4] = 7.0                                         # constant column
    rows = [(int(i), int(y[i]), *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "flow_id long, y int, a double, b double, c double, d double, e double")


def test_moments_of_folds_combine(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(1e6, 1.0, 500), rng.random(500), np.full(500, 7.1)])
    fold = rng.integers(0, 5, 500)
    df = spark.createDataFrame([(int(f), *map(float, v)) for f, v in zip(fold, x)], "fold int, a double, b double, c double")
    parts = FT.moments_by(df, ["a", "b", "c"], "fold")
    got, rest = FT.combined_moments([m for f, m in parts.items() if f != 2]), x[fold != 2]
    assert got.n == len(rest) and got.std[2] == 0.0
    assert got.mean == pytest.approx(rest.mean(0), rel=1e-12)
    assert got.std[:2] == pytest.approx(rest.std(0)[:2], rel=1e-9)
    assert FT.correlation_of(got.gram)[0, 1] == pytest.approx(np.corrcoef(rest[:, 0], rest[:, 1])[0, 1], abs=1e-9)
