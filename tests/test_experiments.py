"""Experiment steps on the smallest tables with tiny grids: every code path, quickly."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabwise.models import experiments as ex
from tabwise.plans import credit_models


@pytest.fixture(scope="module")
def frame(spark, data_root):
    return credit_models.credit_frame(spark, os.path.join(data_root, "sf0.001"))


def tiny_grids():
    return {
        "logistic": ex.logistic_candidates((0.1, 1.0)),
        "knn": ex.knn_candidates((2, 3), ("euclidean", "manhattan")),
        "gbt": ex.gbt_candidates((2,), (2,), trees=3),
        "forest": ex.forest_candidates(("gini",), (2,), (2,), trees=5),
    }


@pytest.mark.parametrize("treatment", ["plain", "smote"])
def test_run_treatment(frame, treatment):
    rows = ex.run_treatment(frame, treatment, tiny_grids())
    assert {r["model"] for r in rows} == set(tiny_grids())
    n_test = {r["n_test"] for r in rows}
    assert len(n_test) == 1
    for r in rows:
        for k in ("cv_accuracy", "test_accuracy", "precision_1", "recall_1", "f1_1"):
            assert 0.0 <= r[k] <= 1.0


def test_projection_treatment(frame):
    projected = ex.project_frame(frame, 3)
    assert len(projected.train.first()["features_arr"]) == 3
    rows = ex.run_treatment(projected, "pca", {"logistic": ex.logistic_candidates((1.0,))})
    assert rows[0]["n_test"] == frame.test.count()


def test_projection_is_fitted_on_oversampled_rows(frame):
    train, test = ex.TREATMENTS["smote_pca"](frame.train, frame.test)
    assert len({r["count"] for r in train.groupBy("label").count().collect()}) == 1
    # Scores of the rows that the components were fitted on are uncorrelated.
    assert abs(train.select(F.corr(F.col("features_arr")[0], F.col("features_arr")[1])).first()[0]) < 1e-6
    assert test.count() == frame.test.count()
    rows = ex.run_treatment(frame, "smote_pca", {"logistic": ex.logistic_candidates((1.0,))})
    assert rows[0]["n_train"] == train.count() and rows[0]["n_test"] == frame.test.count()


def test_oversampling_levels_classes_and_keeps_test_rows_out(frame):
    over = ex.oversample(frame.train)
    counts = {r["label"]: r["count"] for r in over.groupBy("label").count().collect()}
    assert len(set(counts.values())) == 1
    test_ids = {r["id"] for r in frame.test.select("id").collect()}
    assert not test_ids & {r["id"] for r in over.select("id").collect()}


def test_out_of_fold_scoring_covers_each_row_once(frame):
    cand = ex.logistic_candidates((1.0,))[0]
    parts = [ex.score_model(cand, frame.train.filter(F.col("fold") != f), frame.train.filter(F.col("fold") == f))
             for f in range(5)]
    ids = [r["id"] for p in parts for r in p.select("id").collect()]
    assert len(ids) == len(set(ids)) == frame.train.count()


def test_network_metrics(frame):
    scored, n_train = ex.network_test_scores(frame, False, max_iter=20)
    m = ex.network_metrics(scored)
    assert m["log_loss"] >= 0 and 0 <= m["accuracy"] <= 1 and m["n_test"] == frame.test.count()
