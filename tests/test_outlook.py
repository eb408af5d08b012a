"""Growth bands, figures as known, saved models and state forecasts against plain Python on small rows."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tabwise.operators.bootstrap import growth_band
from tabwise.plans import credit_outlook, retail_history
from tabwise.sources.tables import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_figures_as_known_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same_rows(retail_history.sales_figures_as_known(spark, base), base, retail_history.SALES_FIGURES_AS_KNOWN_SQL)


def test_band_holds_its_share_of_all_possible_draws(spark):
    units = {"a": [(12.0, 10.0), (30.0, 20.0), (9.0, 10.0), (50.0, 45.0)], "b": [(3.0, 2.0)], "c": [(1.0, 0.0)], "d": [(5.0, 0.0), (4.0, 2.0), (1.0, 1.0)]}
    rows = [(g, *u) for g, us in units.items() for u in us]
    found = {r["g"]: r for r in growth_band(spark.createDataFrame(rows, "g string, now double, before double"), ["g"], "now", "before").collect()}
    for group, us in units.items():
        draws = [tuple(map(sum, zip(*d))) for d in itertools.product(us, repeat=len(us))]
        growth = np.array([a / b - 1 for a, b in draws if b > 0])
        lower, upper = found[group]["lower"], found[group]["upper"]
        if not len(growth):
            assert lower is None and upper is None
            continue
        assert (growth < lower - 1e-9).mean() <= 0.04 and (growth <= lower + 1e-9).mean() >= 0.01
        assert (growth > upper + 1e-9).mean() <= 0.04 and (growth >= upper - 1e-9).mean() >= 0.01


def test_growth_pairs_weeks_a_year_apart(spark):
    sales = spark.sql("""SELECT bigint(store) store, int(1) dept, date, double(amount) weekly_sales, false is_holiday, TIMESTAMP_NTZ'2012-12-01' loaded_at
        FROM VALUES (1, '2011-01-07', 10), (1, '06/01/2012', 15), (1, '2012-01-13', 99), (2, '2011-01-07', 10), (2, '2012-01-06', 5), (3, '2011-01-07', 1), (3, '2012-01-06', 7)
        AS t(store, date, amount)""")
    stores = spark.createDataFrame([(1, "A", 1), (2, "A", 1)], "store bigint, type string, size int")
    row, = retail_history.comparable_growth(sales, stores).collect()
    assert tuple(row)[:7] == ("A", 2012, 2, 2, 20.0, 20.0, 0.0) and (row["lower"], row["upper"]) == (-0.5, 0.5)


def test_saved_model_scores_applicants_without_history(spark, sf01, tmp_path):
    applicants, history = read_table(spark, sf01, "loan_applicants"), read_table(spark, sf01, "credit_history")
    model, quality = credit_outlook.fit_default_risk(applicants, history)
    assert quality.first()["n_rows"] > 0
    model.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    scores = {r["id"]: r["probability"] for r in credit_outlook.score_new_applicants(loaded, applicants, history).collect()}
    assert set(scores) == {r[0] for r in applicants.select("id").subtract(history.select("id")).collect()}
    assert all(0 <= p <= 1 for p in scores.values())
    few = sorted(scores)[:20]
    again = credit_outlook.score_new_applicants(model, applicants.where(applicants["id"].isin(few)), history).collect()
    assert {r["id"]: r["probability"] for r in again} == {i: scores[i] for i in few}


def test_state_forecast_follows_observed_moves(spark):
    rows = [(1, -2, "0"), (1, -1, " c"), (1, 0, "C"), (1, 0, "C"), (2, -1, "0"), (2, 0, "0"), (3, -3, "0"), (3, 0, None)]
    states = credit_outlook.monthly_states(spark.createDataFrame(rows, "id bigint, months_balance int, status string"))
    found = {(r["months_ahead"], r["state"]): r["expected_accounts"] for r in credit_outlook.overdue_forecast(states, credit_outlook.state_moves(states)).collect()}
    assert len(found) == 13 * 9
    for ahead in range(13):
        assert found[ahead, "0"] == pytest.approx(0.5**ahead) and found[ahead, "C"] == pytest.approx(2 - 0.5**ahead) and found[ahead, "other"] == 1
