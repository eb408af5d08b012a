"""Exact quantiles against numpy, and the statistics that rest on them."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwise.operators import distribution
from tabwise.operators.ordering import running_totals
from tabwise.operators.quantiles import exact_quantiles
from tabwise.plans.retail import markdown_effect
from tabwise.sources.tables import STORE_WEEKS, WEEKLY_SALES

PROBS = [0.0, 0.25, 0.5, 0.9, 1.0]


def test_quantiles_equal_numpy(spark):
    df = spark.range(0, 50_003, 1, 7).select(
        F.pow(F.rand(3), 4).alias("skewed"), (F.col("id") % 3).alias("ties"), F.when(F.col("id") < 5, F.col("id")).alias("few"),
        F.when(F.col("id") % 3 > 0, 7.5).otherwise(F.col("id")).alias("hot"), F.lit(None).cast("double").alias("none")).checkpoint()
    got = exact_quantiles(df, [F.col(c) for c in df.columns], PROBS)
    rows = df.toPandas()
    for c, q in zip(df.columns[:-1], got):
        assert q == pytest.approx(np.quantile(rows[c].dropna().astype(float), PROBS).tolist(), rel=1e-12), c
    assert got[-1] is None


def test_a_sketch_that_misses_is_widened(spark):
    df = spark.range(5000).select(F.col("id").cast("double").alias("x")).checkpoint()
    assert exact_quantiles(df, [F.col("x")], [0.3, 0.77], accuracy=3) == [pytest.approx([0.3 * 4999, 0.77 * 4999])]


def test_box_stats_per_class_and_without_rows(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", None), (None, 5.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r.asDict() for r in distribution.box_stats(df, ["x"], by="g").collect()}
    assert set(got) == {"a", "b"} and got["b"]["n"] == 0 and got["b"]["median"] is None
    assert (got["a"]["q1"], got["a"]["median"], got["a"]["q3"], got["a"]["upper_whisker"], got["a"]["n_outliers"]) == (1.75, 2.5, 4.75, 3.0, 1)
    empty = distribution.box_stats(df.limit(0), ["x"], by="g")
    assert empty.count() == 0 and "g" in empty.columns


def test_markdown_effect_compares_each_store_with_itself(spark):
    """Store 2 sells and discounts ten times as much; inside each store, sales fall by 2 per unit of markdown."""
    weeks = [datetime.date(2011, 2, 4) + datetime.timedelta(7 * k) for k in range(4)]
    sales, figures = [], []
    for store, scale in ((1, 100.0), (2, 1000.0)):
        for k, week in enumerate(weeks):
            sales.append({"store": store, "dept": 1, "date": str(week), "weekly_sales": 5 * scale - 2 * k, "is_holiday": True})
            # The last week has no recorded markdown and must not count.
            figures.append({"store": store, "date": str(week), "markdown1": scale + k if k < 3 else None})
    frame = lambda rows, schema: spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    row = markdown_effect(frame(sales, WEEKLY_SALES), frame(figures, STORE_WEEKS)).first()
    assert (row["n"], row["n_stores"], row["rank"]) == (6, 2, 1)
    assert row["slope"] == pytest.approx(-2) and row["r2"] == pytest.approx(1)


@pytest.mark.parametrize("buckets", [None, 7])
@pytest.mark.parametrize("descending", [True, False])
def test_running_totals_cross_buckets(spark, buckets, descending):
    df = spark.range(300).select((F.col("id") % 2).alias("g"), F.pow("id", F.lit(3)).alias("x"), (F.col("id") % 5).alias("n"))
    got = running_totals(df, "x", ["n"], ["g"], descending, buckets).toPandas().sort_values("x", ascending=not descending)
    assert (got["cum_n"] == got.groupby("g")["n"].cumsum()).all()
    assert (got["position"] == got.groupby("g").cumcount() + 1).all()
