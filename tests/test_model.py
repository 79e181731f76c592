"""The outcome network: gradients, learning, scoring, splits and saved weights."""

from __future__ import annotations

import numpy as np
import pytest


def _toy(spark, n=3000, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    y = (x[:, 0] > 0).astype(int) * 3 + (x[:, 1] > 0).astype(int)
    rows = [(i, [float(v) for v in x[i]], int(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "pa_id long, features array<float>, label int")


def test_leakage_free_matrix_job(spark, mid_dir):
    from batterbox.operators.matchup import H2H_FEATURES
    from batterbox.plans import jobs

    free = jobs.leakage_free_feature_matrix(spark, mid_dir)
    full = jobs.feature_matrix_table(spark, mid_dir)
    other = [c for c in full.columns if c not in H2H_FEATURES]
    assert free.count() == full.count() == free.select("pa_id").distinct().count()
    assert free.select(*other).exceptAll(full.select(*other)).isEmpty()
    assert not free.select("pa_id", *H2H_FEATURES).exceptAll(full.select("pa_id", *H2H_FEATURES)).isEmpty()
