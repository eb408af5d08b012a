"""Model fits against closed-form or numpy solutions on data built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tabwise.models import zoo


def newton_logistic(x, y, c):
    """Minimise C·Σ log(1 + exp(−s(w·x + b))) + ½‖w‖² by Newton steps (intercept unpenalised)."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-xa @ w))
        grad = c * xa.T @ (p - y) + reg @ w
        hess = c * (xa.T * (p * (1 - p))) @ xa + reg
        w -= np.linalg.solve(hess, grad)
    return w


def test_logistic_matches_c_weighted_objective(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 3))
    y = (x @ np.array([1.5, -2.0, 0.5]) + rng.normal(size=400) > 0).astype(float)
    df = spark.createDataFrame([([float(v) for v in row], float(t)) for row, t in zip(x, y)],
                               "f array<double>, label double")
    data = df.select(array_to_vector("f").alias("features"), "label")
    model = zoo.logistic(1.0, 400, max_iter=2000, tol=1e-12).fit(data)
    expect = newton_logistic(x, y, 1.0)
    got = np.append(model.coefficients.toArray(), model.intercept)
    assert got == pytest.approx(expect, rel=1e-4, abs=1e-6)


def test_weighted_fit_equals_a_fit_on_copies(spark):
    from tabwise.models.experiments import logistic_candidates
    from tabwise.models.tuning import fit_estimator

    rng = np.random.default_rng(5)
    rows = [([float(x)], float(x + rng.normal() > 0.5)) for x in rng.normal(size=80)]
    df = spark.createDataFrame(rows, "f array<double>, label double").select(array_to_vector("f").alias("features"), "label")
    copies = df.withColumn("n", F.explode(F.when(F.col("label") == 1, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))))
    weighted = df.withColumn("weight", F.col("label") + 1)
    n = copies.count()
    fits = [fit_estimator(logistic_candidates((1.0,))[0], t, n) for t in (weighted, copies.drop("n"))]
    assert fits[0].coefficients[0] == pytest.approx(fits[1].coefficients[0], rel=1e-4)
