"""Retail queries that look back: growth over the year before, and figures as they were known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.operators.bootstrap import growth_band
from tabwise.operators.latest import latest_by
from tabwise.plans.retail import STORE_WEEK_FIGURES, with_week
from tabwise.sources.tables import read_table

YEAR_DAYS = 364
"""52 weeks, so that a week is held against the same weekday."""


def newest_sales(sales: DataFrame) -> DataFrame:
    """The row loaded last per store, department and week; of rows loaded together, that with the greater date text."""
    return latest_by(with_week(sales).where("week is not null"), ["store", "dept", "week"], ["loaded_at", "date"], ["weekly_sales", "loaded_at"])


def comparable_growth(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Growth per store type and calendar year over series that also sold 52 weeks earlier.

    The 95 percent band resamples stores, each with all its weeks, since weeks of one store move together.
    """
    year_before = Window.partitionBy("store", "dept").orderBy(F.unix_date("week")).rangeBetween(-YEAR_DAYS, -YEAR_DAYS)
    pairs = newest_sales(sales).withColumn("before", F.max("weekly_sales").over(year_before)).where("before is not null")
    per_store = (pairs.groupBy("store", F.year("week").alias("year"))
                 .agg(F.count("*").alias("n"), F.sum("weekly_sales").alias("sales"), F.sum("before").alias("before"))
                 .join(stores.select("store", "type").distinct(), "store")).checkpoint()
    growth = per_store.groupBy("type", "year").agg(
        F.count("*").alias("n_stores"), F.sum("n").alias("n_pairs"), F.sum("sales").alias("sales"), F.sum("before").alias("sales_before"))
    return (growth.withColumn("growth", F.when(F.col("sales_before") > 0, F.col("sales") / F.col("sales_before") - 1))
            .join(growth_band(per_store, ["type", "year"], "sales", "before"), ["type", "year"]))


def comparable_sales_growth(spark: SparkSession, base: str) -> DataFrame:
    """Yearly growth of comparable sales per store type, with a bootstrap band."""
    return comparable_growth(read_table(spark, base, "weekly_sales"), read_table(spark, base, "retail_stores"))


SALES_FIGURES_AS_KNOWN_SQL = """
WITH dated AS (SELECT *, coalesce(try_strptime(date, '%d/%m/%Y'), try_strptime(date, '%Y-%m-%d'))::DATE AS week FROM weekly_sales),
sales AS (SELECT * FROM dated WHERE week IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY store, dept, week ORDER BY loaded_at DESC, date DESC) = 1),
figures AS (SELECT *, coalesce(try_strptime(date, '%d/%m/%Y'), try_strptime(date, '%Y-%m-%d'))::DATE AS week FROM store_weeks)
SELECT s.store, s.dept, s.week, s.weekly_sales, s.loaded_at, f.updated_at AS published_at, f.temperature, f.fuel_price, f.markdown1,
       f.markdown2, f.markdown3, f.markdown4, f.markdown5, f.cpi, f.unemployment,
       EXISTS (SELECT 1 FROM figures l WHERE l.store = s.store AND l.week = s.week AND l.updated_at > s.loaded_at) AS published_later
FROM sales s LEFT JOIN figures f ON f.store = s.store AND f.week = s.week AND f.updated_at <= s.loaded_at
QUALIFY row_number() OVER (PARTITION BY s.store, s.dept, s.week ORDER BY f.updated_at DESC NULLS LAST, f.date DESC) = 1
"""


def figures_as_known(sales: DataFrame, store_weeks: DataFrame) -> DataFrame:
    """Each current sales amount with the store-week figures published last before it was loaded.

    Publications and sales of a store and week are put on one time line, and each sale takes the last publication
    before it.  That needs one shuffle and no join of every sale with every publication.
    """
    figures = F.struct(F.col("updated_at").alias("published_at"), *STORE_WEEK_FIGURES)
    published = (with_week(store_weeks).where("week is not null")
                 .select("store", "week", F.col("updated_at").alias("at"), F.lit(0).alias("sale"), "date", figures.alias("figures")))
    sold = newest_sales(sales).select("store", "week", F.col("loaded_at").alias("at"), F.lit(1).alias("sale"), "dept", "weekly_sales")
    line = Window.partitionBy("store", "week")
    so_far = line.orderBy("at", "sale", "date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.max(F.when(F.col("sale") == 0, F.col("at"))).over(line)
    return (published.unionByName(sold, allowMissingColumns=True)
            .withColumn("known", F.last("figures", ignorenulls=True).over(so_far)).withColumn("newest", newest).where("sale = 1")
            .select("store", "dept", "week", "weekly_sales", F.col("at").alias("loaded_at"), "known.*",
                    F.coalesce(F.col("newest") > F.col("at"), F.lit(False)).alias("published_later")))


def sales_figures_as_known(spark: SparkSession, base: str) -> DataFrame:
    """Sales with regional and markdown figures as known when the amount arrived."""
    return figures_as_known(read_table(spark, base, "weekly_sales"), read_table(spark, base, "store_weeks"))
