"""Golden cases for the operators on small tables built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabwise.functions import dates
from tabwise.functions.numeric import days_to_years, parse_plain_decimal, round_half_even
from tabwise.operators import distribution, sampling, scaling
from tabwise.operators.encoding import dummy, recode
from tabwise.operators.latest import latest_by
from tabwise.plans.credit import majority_label


def test_majority_label_ties_and_nulls(spark):
    rows = [(1, "X"), (1, "2"), (2, "0"), (2, "C"), (3, "1"), (4, None), (4, None), (4, "C"), (5, "c"), (5, "x")]
    df = spark.createDataFrame(rows, "id long, status string")
    got = {r["id"]: r["target"] for r in majority_label(df).collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 1, 5: 1}


def test_latest_by_keeps_greatest_order(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 5, "c")], "k int, o int, v string")
    got = {r["k"]: r["v"] for r in latest_by(df, ["k"], ["o"]).collect()}
    assert got == {1: "b", 2: "c"}


def test_quartiles_whiskers_and_outliers(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "x double")
    d = distribution.describe(df, ["x"]).first()
    assert (d["q25"], d["q50"], d["q75"]) == (1.75, 2.5, 4.75)
    b = distribution.box_stats(df, ["x"]).first()
    assert (b["lower_whisker"], b["upper_whisker"], b["n_outliers"]) == (1.0, 3.0, 1)


def test_median_and_mean_fill(spark):
    from tabwise.plans.retail import fill_values, impute

    cols = "markdown1 double, markdown2 double, markdown3 double, markdown4 double, markdown5 double, " \
           "unemployment double, cpi double"
    vals = [1.0, 2.0, 3.0, 10.0, None]
    df = spark.createDataFrame([tuple([v] * 7) for v in vals], cols)
    fv = fill_values(df)
    assert fv["markdown1"] == 2.5 and fv["unemployment"] == 2.5 and fv["cpi"] == 4.0
    filled = impute(df, fv).collect()
    assert filled[-1]["markdown3"] == 2.5 and filled[-1]["cpi"] == 4.0


def test_plain_decimal_parsing(spark):
    df = spark.createDataFrame([("1.5",), (" 2 ",), ("x",), ("1d",), ("NA",), ("-3",)], "t string")
    got = [r[0] for r in df.select(parse_plain_decimal(F.col("t"))).collect()]
    assert got == [1.5, 2.0, None, None, None, -3.0]


def test_recode_and_dummies(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,), ("z",)], "c string")
    got = df.select(recode(F.col("c"), {"a": "x"}).alias("r"), dummy(F.col("c"), ["a"]).alias("da"),
                    dummy(F.col("c"), ["b"]).alias("db")).collect()
    assert [r["r"] for r in got] == ["x", None, None, None]
    assert [(r["da"], r["db"]) for r in got] == [(1, 0), (0, 1), (0, 0), (0, 0)]


def test_days_to_years(spark):
    df = spark.createDataFrame([(0,), (-1461,), (-1462,)], "d int")
    assert [r[0] for r in df.select(days_to_years(F.col("d"))).collect()] == [0, 4, 5]


def test_calendar_labels(spark):
    df = spark.createDataFrame([("05/02/2010",), ("2010-02-05",), ("bad",)], "t string")
    d = dates.parse_date(F.col("t"))
    got = df.select(dates.year_label(d), dates.quarter_label(d), dates.month_name(d), dates.weekday_name(d)).collect()
    assert tuple(got[0]) == ("CY2010", "Q1", "February", "Friday")
    assert tuple(got[1]) == tuple(got[0])
    assert got[2][0] is None


def test_round_half_even_on_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (1.015,)], "x double")
    assert [r[0] for r in df.select(round_half_even(F.col("x"))).collect()] == [0.12, 1.01]


def test_histogram_drops_nulls_and_closes_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (None,)], "x double")
    h = {r["bin"]: r["n"] for r in distribution.histogram(df, ["x"], 10).collect()}
    assert h[1] == 1 and h[10] == 1 and sum(h.values()) == 2 and len(h) == 10


def test_standardizer_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    s = scaling.fit_standardizer(df, ["x"])
    got = [r[0] for r in s.transform(df).collect()]
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_stratified_split_quotas(spark):
    rows = [(i, 0) for i in range(80)] + [(100 + i, 1) for i in range(20)]
    df = spark.createDataFrame(rows, "id long, y int")
    s = sampling.stratified_split(df, "y", ["id"], 0.2, 42)
    got = {(r["y"]): r["n"] for r in s.filter("split = 'test'").groupBy("y").agg(F.count("*").alias("n")).collect()}
    assert got == {0: 16, 1: 4}


def test_sampling_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(500)], "id long, y int")
    a = sampling.assign_folds(df, ["id"], 5, "y", 42)
    b = sampling.assign_folds(df.repartition(7), ["id"], 5, "y", 42, )
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = a.groupBy("y", "fold").count().collect()
    for y in range(3):
        ns = [r["count"] for r in sizes if r["y"] == y]
        assert max(ns) - min(ns) <= 1
    u1 = sampling.undersample(df, "y", 0, 50, ["id"], 42)
    u2 = sampling.undersample(df.repartition(3), "y", 0, 50, ["id"], 42)
    assert sorted(u1.collect()) == sorted(u2.collect())
    assert u1.filter("y = 0").count() == 50 and u1.filter("y != 0").count() == df.filter("y != 0").count()
    assert sorted(sampling.undersample(df, "y", 0, 50, ["id"], 7).collect()) != sorted(u1.collect())


def test_random_split_exact_size(spark):
    df = spark.createDataFrame([(i,) for i in range(101)], "id long")
    s = sampling.random_split(df, ["id"], 0.2, 42)
    assert s.filter("split = 'test'").count() == math.ceil(0.2 * 101)


def test_holiday_week_rule_matches_listed_weeks(spark):
    listed = {"2010-02-12", "2010-09-10", "2010-11-26", "2010-12-31", "2011-02-11", "2011-09-09", "2011-11-25",
              "2011-12-30", "2012-02-10", "2012-09-07", "2012-11-23", "2012-12-28", "2013-02-08", "2013-09-06"}
    weeks = spark.range(0, 195).select(F.date_add(F.lit("2010-02-05").cast("date"), (F.col("id") * 7).cast("int"))
                                       .alias("w"))
    got = {str(r["w"]) for r in weeks.filter(dates.holiday_week(F.col("w"))).collect()}
    assert got == listed
