"""Cases where rounding, scale or a missing class could spoil a result."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from tabwise.operators import distribution
from tabwise.plans import credit, retail
from tabwise.sources.tables import STORE_WEEKS


def test_a_value_on_an_edge_belongs_to_the_bin_it_opens(spark):
    lo, hi, bins = -50.8, -26.9, 10
    edges = [lo + b * ((hi - lo) / bins) for b in range(bins)]
    rows = spark.createDataFrame([(float(x),) for x in [*edges, hi]], "x double")
    assert [r[0] for r in rows.select(distribution.bin_index(rows.x, lo, hi, bins)).collect()] == [*range(1, 11), 10]


def test_density_of_a_constant_class_is_null(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0), ("b", 3.0)], "g string, x double")
    found = distribution.kernel_density(rows, ["x"], "g", 5).collect()
    assert all((r["density"] is None) == (r["g"] == "a") for r in found) and len(found) == 10


def test_vintage_curve_counts_accounts_ever_overdue(spark):
    rows = [(1, -2, "X"), (1, -1, "1"), (1, 0, "0"), (1, 0, "0"), (2, -2, "C"), (3, 0, None)]
    found = sorted(map(tuple, credit.vintage_curves(spark.createDataFrame(rows, "id long, months_balance int, status string")).collect()))
    assert found == [(-2, 0, 2, 0, 0.0), (-2, 1, 2, 1, 0.5), (-2, 2, 2, 1, 0.5), (0, 0, 1, 0, 0.0)]


def test_regional_trend_fills_before_averaging(spark):
    def row(store, cpi, unemployment, day="05/02/2010"):
        values = dict.fromkeys(STORE_WEEKS.names) | {"store": store, "date": day, "temperature": 40.0, "fuel_price": 2.5, "cpi": cpi,
                                                     "unemployment": unemployment, "is_holiday": False, "updated_at": datetime.datetime(2010, 3, 1)}
        return tuple(values[c] for c in STORE_WEEKS.names)

    rows = [row(1, 100.0, 8.0), row(1, 100.0, 8.0), row(2, None, 6.0), row(3, 130.0, None), row(1, 100.0, 9.0, "2010-02-12")]
    found = {(r["week"].day, r["figure"]): r for r in retail.regional_trend(spark.createDataFrame(rows, STORE_WEEKS)).collect()}
    cpi = found[5, "cpi"]
    assert (cpi["n"], cpi["n_filled"], cpi["mean_value"]) == (3, 1, pytest.approx((100 + 110 + 130) / 3)) and cpi["lower"] < 113 < cpi["upper"]
    assert found[5, "unemployment"]["mean_value"] == pytest.approx((8 + 6 + 8) / 3) and found[12, "cpi"]["lower"] is None
