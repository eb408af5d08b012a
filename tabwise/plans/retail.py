"""Weekly retail sales study: current sales, store-week figures and store attributes.

Sales and store-week figures arrive with re-sends and later corrections.  The
*current* version of a record is the one loaded (or published) last; every
summary here reads current rows only.  Week dates are written either as
``dd/MM/yyyy`` or ``yyyy-MM-dd`` and are parsed with both formats explicitly.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.functions import dates
from tabwise.functions.numeric import round_half_even
from tabwise.operators import curves, distribution, profile, relationships, sampling
from tabwise.operators.encoding import dummies
from tabwise.operators.latest import latest_by
from tabwise.operators.quantiles import exact_quantiles
from tabwise.sources.merged import merge_into
from tabwise.sources.tables import STORE_WEEKS, read_table
from tabwise.plans.credit import describe_sql, null_profile_sql

MARKDOWNS = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5")
# Skewed columns are filled with their median, the price index with its mean.
MEDIAN_FILLED = (*MARKDOWNS, "unemployment")
MEAN_FILLED = ("cpi",)
STORE_WEEK_FIGURES = ("temperature", "fuel_price", *MARKDOWNS, "cpi", "unemployment")
ROUNDED = ("fuel_price", "markdown4", "markdown5", "cpi", "unemployment")

TYPE_LEVELS = {"a": ("A",), "b": ("B",), "c": ("C",)}
YEAR_LEVELS = {"cy2010": ("CY2010",), "cy2011": ("CY2011",), "cy2012": ("CY2012",)}
QUARTER_LEVELS = {"q1": ("Q1",), "q2": ("Q2",), "q3": ("Q3",), "q4": ("Q4",)}
DAY_LEVELS = {
    "early_weekday": ("Monday", "Tuesday"),
    "mid_weekday": ("Wednesday", "Thursday"),
    "last_weekday": ("Friday",),
    "weekend": ("Saturday", "Sunday"),
}

FEATURE_COLUMNS = (
    "store", "dept", "date", "weekly_sales", "is_holiday", "temperature", "fuel_price", *MARKDOWNS, "cpi",
    "unemployment", "size", "sales_status", "fuel_status", "type_a", "type_b", "type_c", "year_cy2010",
    "year_cy2011", "year_cy2012", "quarter_q1", "quarter_q2", "quarter_q3", "quarter_q4",
    "day_early_weekday", "day_mid_weekday", "day_last_weekday", "day_weekend",
)


# ---------------------------------------------------------------- current rows

def with_week(df: DataFrame) -> DataFrame:
    """Add the parsed week date ``week``."""
    return df.withColumn("week", dates.parse_date(F.col("date")))


def current_sales(sales: DataFrame) -> DataFrame:
    """Per (store, dept, week) the row with the latest ``loaded_at``; unparseable dates left out."""
    parsed = with_week(sales).filter(F.col("week").isNotNull())
    return latest_by(parsed, ["store", "dept", "week"], ["loaded_at"],
                     ["weekly_sales", "is_holiday", "loaded_at"])


def current_store_weeks(store_weeks: DataFrame) -> DataFrame:
    """Per (store, week) the row with the latest ``updated_at``; unparseable dates left out."""
    parsed = with_week(store_weeks).filter(F.col("week").isNotNull())
    return latest_by(parsed, ["store", "week"], ["updated_at"],
                     [*STORE_WEEK_FIGURES, "is_holiday", "updated_at"])


def fill_values(current: DataFrame) -> dict[str, float | None]:
    """Median of each median-filled column and mean of each mean-filled column."""
    medians = exact_quantiles(current, [F.col(c) for c in MEDIAN_FILLED], [0.5])
    means = current.agg(*[F.avg(c).alias(c) for c in MEAN_FILLED]).first()
    return {c: m and m[0] for c, m in zip(MEDIAN_FILLED, medians)} | means.asDict()


def impute(current: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace nulls by the given fill values; non-null values unchanged."""
    return current.select(*[
        F.coalesce(F.col(c), F.lit(values[c]).cast("double")).alias(c) if c in values else F.col(c)
        for c in current.columns
    ])


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def build_feature_table(sales: DataFrame, store_weeks: DataFrame, stores: DataFrame) -> DataFrame:
    """Join current sales to imputed current store-week figures and store attributes.

    Imputation statistics come from all current store-week rows before the
    join; the above-mean flags use the means of the joined rows.  The store
    table is a small dimension; adaptive execution broadcasts it.
    """
    sw = current_store_weeks(store_weeks).checkpoint()
    sw = impute(sw, fill_values(sw)).drop("is_holiday", "updated_at")
    joined = (current_sales(sales).drop("loaded_at")
              .join(sw, ["store", "week"], "inner")
              .join(stores.select("store", "type", "size"), "store", "left")).checkpoint()
    means = joined.agg(F.avg("weekly_sales").alias("s"), F.avg("fuel_price").alias("f")).first()

    def above(col: str, mean: float | None):
        if mean is None:
            return F.lit(0)
        return F.when(F.col(col) > F.lit(mean), 1).otherwise(0)

    d = F.col("week")
    out = joined.select(
        "store", "dept", F.col("week").alias("date"), "weekly_sales",
        F.col("is_holiday").cast("int").alias("is_holiday"), "temperature",
        *[round_half_even(F.col(c)).alias(c) if c in ROUNDED else F.col(c)
          for c in ("fuel_price", *MARKDOWNS, "cpi", "unemployment")],
        "size",
        above("weekly_sales", means["s"]).cast("int").alias("sales_status"),
        above("fuel_price", means["f"]).cast("int").alias("fuel_status"),
        *dummies(F.col("type"), "type", TYPE_LEVELS),
        *dummies(dates.year_label(d), "year", YEAR_LEVELS),
        *dummies(dates.quarter_label(d), "quarter", QUARTER_LEVELS),
        *dummies(dates.weekday_name(d), "day", DAY_LEVELS),
    )
    return out.select(*FEATURE_COLUMNS)


def retail_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """Joined, imputed and encoded retail table, one row per current sales row."""
    return build_feature_table(_read(spark, base, "weekly_sales"), _read(spark, base, "store_weeks"),
                               _read(spark, base, "retail_stores"))


def _sales(spark: SparkSession, base: str) -> DataFrame:
    return current_sales(_read(spark, base, "weekly_sales"))


# ---------------------------------------------------------------- summaries of sales

def holiday_flag_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Do the sales and store-week holiday flags agree on every joined row?"""
    sales = _sales(spark, base).select("store", "week", F.col("is_holiday").alias("h_sales"))
    sw = current_store_weeks(_read(spark, base, "store_weeks")).select(
        "store", "week", F.col("is_holiday").alias("h_weeks"))
    joined = sales.join(sw, ["store", "week"])
    agg = joined.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_if(~F.col("h_sales").eqNullSafe(F.col("h_weeks"))).alias("n_mismatch"))
    return agg.select(F.col("n_rows").cast("bigint"), F.col("n_mismatch").cast("bigint"),
                      (F.col("n_mismatch") == 0).alias("all_equal"))


def holiday_mean_sales(spark: SparkSession, base: str) -> DataFrame:
    """Mean weekly department sales in holiday weeks against other weeks."""
    return (_sales(spark, base).groupBy("is_holiday")
            .agg(F.avg("weekly_sales").alias("mean_sales"), F.count(F.lit(1)).cast("bigint").alias("n_rows")))


def sales_by_date_and_holiday(spark: SparkSession, base: str) -> DataFrame:
    """Total sales per week date and holiday flag."""
    return (_sales(spark, base).groupBy("week", "is_holiday")
            .agg(F.sum("weekly_sales").alias("total_sales"), F.count(F.lit(1)).cast("bigint").alias("n_rows")))


def seasonal_sales_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean sales by year, quarter, month and weekday, with each label's calendar position.

    Every row contributes to four (level, label) groups; the four groupings are
    computed in one pass and one shuffle.
    """
    d = F.col("week")
    levels = F.array(
        F.struct(F.lit("year").alias("level"), dates.year_label(d).alias("label"), F.year(d).alias("sort_order")),
        F.struct(F.lit("quarter").alias("level"), dates.quarter_label(d).alias("label"),
                 F.quarter(d).alias("sort_order")),
        F.struct(F.lit("month").alias("level"), dates.month_name(d).alias("label"), F.month(d).alias("sort_order")),
        F.struct(F.lit("weekday").alias("level"), dates.weekday_name(d).alias("label"),
                 dates.weekday_number(d).alias("sort_order")),
    )
    rows = _sales(spark, base).select("weekly_sales", F.inline(levels))
    return (rows.groupBy("level", "label", "sort_order")
            .agg(F.avg("weekly_sales").alias("mean_sales"), F.count(F.lit(1)).cast("bigint").alias("n_rows"))
            .select("level", "label", F.col("sort_order").cast("int"), "mean_sales", "n_rows"))


def store_holiday_mean_sales(spark: SparkSession, base: str) -> DataFrame:
    """Per store: mean sales in holiday weeks, in other weeks, and their ratio."""
    s = _sales(spark, base)
    agg = s.groupBy("store").agg(
        F.avg(F.when(F.col("is_holiday"), F.col("weekly_sales"))).alias("mean_holiday"),
        F.avg(F.when(~F.col("is_holiday"), F.col("weekly_sales"))).alias("mean_other"))
    return agg.select("store", "mean_holiday", "mean_other",
                      F.try_divide(F.col("mean_holiday"), F.col("mean_other")).alias("lift"))


def store_type_mean_share(spark: SparkSession, base: str) -> DataFrame:
    """Each store type's mean weekly sales as a share of the sum of type means."""
    s = _sales(spark, base).join(_read(spark, base, "retail_stores").select("store", "type"), "store")
    means = s.groupBy("type").agg(F.avg("weekly_sales").alias("mean_sales"))
    return means.select("type", "mean_sales",
                        (F.col("mean_sales") / F.sum("mean_sales").over(Window.partitionBy())).alias("share"))


def _ranked_top(df: DataFrame, order: list, k: int, cols: list[str]) -> DataFrame:
    """The first k rows by ``order`` with rank 1..k; the sort is a bounded top-k."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def top_stores_by_sales(spark: SparkSession, base: str) -> DataFrame:
    """The ten stores with the highest total current sales."""
    totals = _sales(spark, base).groupBy("store").agg(F.sum("weekly_sales").alias("total_sales"))
    return _ranked_top(totals, [F.col("total_sales").desc(), F.col("store")], 10, ["store", "total_sales"])


def top_stores_by_departments(spark: SparkSession, base: str) -> DataFrame:
    """The ten stores with the most distinct departments reporting sales."""
    counts = (_read(spark, base, "weekly_sales").select("store", "dept").distinct()
              .groupBy("store").agg(F.count(F.lit(1)).cast("bigint").alias("n_depts")))
    return _ranked_top(counts, [F.col("n_depts").desc(), F.col("store")], 10, ["store", "n_depts"])


def yearly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Total and mean sales per calendar year, ranked by total."""
    by_year = (_sales(spark, base).groupBy(F.year("week").alias("year"))
               .agg(F.sum("weekly_sales").alias("total_sales"), F.avg("weekly_sales").alias("mean_sales"),
                    F.count(F.lit(1)).cast("bigint").alias("n_rows")))
    rank = F.row_number().over(Window.orderBy(F.col("total_sales").desc(), F.col("year")))
    return by_year.select(F.col("year").cast("int"), "total_sales", "mean_sales", "n_rows",
                          rank.cast("int").alias("rank_by_total"))


def stores_per_type(spark: SparkSession, base: str) -> DataFrame:
    """Number of stores and mean floor size per store type."""
    stores = _read(spark, base, "retail_stores")
    return (stores.groupBy("type")
            .agg(F.count_distinct("store").cast("bigint").alias("n_stores"),
                 F.avg("size").alias("mean_size")))


def largest_stores(spark: SparkSession, base: str) -> DataFrame:
    """The ten largest stores by floor size (ties by store number)."""
    stores = _read(spark, base, "retail_stores")
    return _ranked_top(stores, [F.col("size").desc(), F.col("store")], 10, ["store", "type", "size"])


def weekly_sales_trend(spark: SparkSession, base: str) -> DataFrame:
    """Mean weekly department sales per week and store type, with a 95% band."""
    s = _sales(spark, base).join(_read(spark, base, "retail_stores").select("store", "type"), "store")
    return distribution.mean_band(s, ["type", "week"], "weekly_sales").withColumnRenamed("mean", "mean_sales")


REGIONAL_FIGURES = ("cpi", "unemployment", "temperature", "fuel_price")


def regional_trend(store_weeks: DataFrame) -> DataFrame:
    """Mean of each regional figure per week over all stores, with a 95% band; missing values are filled first."""
    current = current_store_weeks(store_weeks)
    filled = impute(current.select("week", *REGIONAL_FIGURES, *[F.col(c).isNull().alias(f"{c}_filled") for c in REGIONAL_FIGURES]),
                    {c: v for c, v in fill_values(current).items() if c in REGIONAL_FIGURES})
    rows = filled.select("week", F.inline(F.array(*[
        F.struct(F.lit(c).alias("figure"), F.col(c).alias("value"), F.col(f"{c}_filled").alias("was_null")) for c in REGIONAL_FIGURES])))
    stats = rows.groupBy("week", "figure").agg(
        F.count("*").alias("n"), F.count_if("was_null").alias("n_filled"), F.avg("value").alias("mean_value"), F.stddev_samp("value").alias("s"))
    half = F.when(F.col("n") >= 2, 1.96 * F.col("s") / F.sqrt("n"))
    return stats.select("week", "figure", "n", "n_filled", "mean_value", (F.col("mean_value") - half).alias("lower"), (F.col("mean_value") + half).alias("upper"))


def regional_figures_trend(spark: SparkSession, base: str) -> DataFrame:
    """Weekly course of price index, unemployment, temperature and fuel price."""
    return regional_trend(_read(spark, base, "store_weeks"))


def weekly_sales_auto_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Histogram of weekly department sales with a data-driven bin count."""
    return distribution.auto_histogram(_sales(spark, base), "weekly_sales")


def weekly_sales_approx_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of weekly sales per store (mergeable sketch, rank error ≤ n/accuracy)."""
    s = _sales(spark, base)
    q = s.groupBy("store").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                               F.percentile_approx("weekly_sales", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("store", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"))


def store_department_count_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct departments per store (HyperLogLog++; relative error about ``rsd``)."""
    s = _read(spark, base, "weekly_sales")
    return s.groupBy("store").agg(F.approx_count_distinct("dept", rsd).cast("bigint").alias("approx_depts"))


# ---------------------------------------------------------------- store-week figures

def store_weeks_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column of the raw store-week figures."""
    return profile.null_profile(_read(spark, base, "store_weeks"))


def store_weeks_describe(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of the current store-week figures before imputation."""
    return distribution.describe(current_store_weeks(_read(spark, base, "store_weeks")), STORE_WEEK_FIGURES)


def store_weeks_merge(spark: SparkSession, base: str) -> DataFrame:
    """One current row per store and week, newest publication winning, nulls kept."""
    cur = current_store_weeks(_read(spark, base, "store_weeks"))
    return cur.select("store", "week", *STORE_WEEK_FIGURES, "is_holiday", "updated_at")


def merge_store_weeks(delivery: DataFrame, path: str) -> None:
    """Merge published figures into the store-week table at ``path``; only months with new rows are rewritten."""
    rows = with_week(delivery).where("week is not null").select("store", "week", *STORE_WEEK_FIGURES, "is_holiday", "updated_at")
    merge_into(rows, "week", path, ["store", "week"], "updated_at")


def store_weeks_imputed(spark: SparkSession, base: str) -> DataFrame:
    """Current store weeks with markdown, unemployment and price-index gaps filled."""
    cur = current_store_weeks(_read(spark, base, "store_weeks")).checkpoint()
    filled = impute(cur, fill_values(cur))
    return filled.select("store", "week", *MARKDOWNS, "cpi", "unemployment")


FILL_PLAN_COLUMNS = (*MARKDOWNS, "cpi", "unemployment")


def store_weeks_fill_plan(spark: SparkSession, base: str) -> DataFrame:
    """Median or mean filling per column, chosen by whether the column has box-plot outliers."""
    cur = current_store_weeks(_read(spark, base, "store_weeks")).checkpoint()
    box = distribution.box_stats(cur, FILL_PLAN_COLUMNS)
    stats = cur.agg(*[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(FILL_PLAN_COLUMNS)],
                    *[F.avg(c).alias(f"_a{i}") for i, c in enumerate(FILL_PLAN_COLUMNS)])
    per_col = stats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").cast("bigint").alias("n_missing"),
                 F.col(f"_a{i}").alias("mean")) for i, c in enumerate(FILL_PLAN_COLUMNS)])))
    plan = per_col.join(box.select("column", "n_outliers", "median"), "column", "left")
    method = F.when(F.col("n_outliers") > 0, "median").otherwise("mean")
    return plan.select("column", "n_missing", F.coalesce(F.col("n_outliers"), F.lit(0)).cast("bigint").alias("n_outliers"),
                       method.alias("method"),
                       F.when(F.col("n_outliers") > 0, F.col("median")).otherwise(F.col("mean")).alias("fill_value"))


# ---------------------------------------------------------------- data quality

def source_duplicate_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows beyond the first per key or whole row, for each raw source."""
    apps = _read(spark, base, "loan_applicants")
    hist = _read(spark, base, "credit_history")
    lines = _read(spark, base, "bank_contacts")
    sales = _read(spark, base, "weekly_sales")
    sw = _read(spark, base, "store_weeks")
    checks = [
        ("loan_applicants", "id", apps, ["id"]),
        ("credit_history", "*", hist, None),
        ("bank_contacts", "line", lines, ["line"]),
        ("weekly_sales", "*", sales, None),
        ("weekly_sales", "store,dept,date", with_week(sales), ["store", "dept", "week"]),
        ("store_weeks", "*", sw, None),
        ("store_weeks", "store,date", with_week(sw), ["store", "week"]),
    ]
    parts = [profile.duplicate_count(df, keys).select(F.lit(src).alias("source"), F.lit(k).alias("keys"), "*")
             for src, k, df, keys in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- feature-table statistics

CORRELATION_COLUMNS = ("weekly_sales", "is_holiday", "temperature", "fuel_price", *MARKDOWNS, "cpi",
                       "unemployment", "size", "sales_status", "fuel_status", "dept")


def retail_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlations among sales, regional figures, markdowns and size."""
    return relationships.corr_pairs(retail_feature_table(spark, base), CORRELATION_COLUMNS)


TREND_PAIRS = (
    *[("weekly_sales", y) for y in ("temperature", "fuel_price", "cpi", "unemployment", *MARKDOWNS, "size", "dept")],
    ("temperature", "weekly_sales"), ("fuel_price", "weekly_sales"),
)


def sales_trend_lines(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares lines between sales and regional, markdown and size figures."""
    return relationships.trend_lines(retail_feature_table(spark, base), TREND_PAIRS)


SCATTER_PAIRS = tuple(("weekly_sales", y) for y in ("temperature", "fuel_price", "cpi", "unemployment"))


def sales_scatter_grid(spark: SparkSession, base: str) -> DataFrame:
    """Binned joint counts of sales against regional figures, by holiday flag."""
    return distribution.scatter_grid(retail_feature_table(spark, base), SCATTER_PAIRS, by="is_holiday", bins=20)


F_SCORE_EXCLUDED = ("store", "date", "weekly_sales", "sales_status")
F_SCORE_CANDIDATES = tuple(c for c in FEATURE_COLUMNS if c not in F_SCORE_EXCLUDED)


def sales_f_scores(spark: SparkSession, base: str) -> DataFrame:
    """Univariate regression F score of every candidate feature against weekly sales."""
    return relationships.regression_f_scores(retail_feature_table(spark, base), F_SCORE_CANDIDATES, "weekly_sales")


# ---------------------------------------------------------------- SQL statements of query results
# Plain SQL statements of what some queries return, over views named like the
# input tables.  Tests run them on an independent engine and compare.

CURRENT_SALES_SQL = """
SELECT store, dept, week, weekly_sales, is_holiday, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY store, dept, week ORDER BY loaded_at DESC) AS rn
  FROM (SELECT *, coalesce(try_strptime(date, '%d/%m/%Y'), try_strptime(date, '%Y-%m-%d'))::DATE AS week
        FROM weekly_sales)
  WHERE week IS NOT NULL
) WHERE rn = 1
"""

CURRENT_STORE_WEEKS_SQL = """
SELECT * EXCLUDE (rn, date) FROM (
  SELECT *, row_number() OVER (PARTITION BY store, week ORDER BY updated_at DESC) AS rn
  FROM (SELECT *, coalesce(try_strptime(date, '%d/%m/%Y'), try_strptime(date, '%Y-%m-%d'))::DATE AS week
        FROM store_weeks)
  WHERE week IS NOT NULL
) WHERE rn = 1
"""

HOLIDAY_MEAN_SALES_SQL = f"""
SELECT is_holiday, avg(weekly_sales) AS mean_sales, count(*)::BIGINT AS n_rows
FROM ({CURRENT_SALES_SQL}) GROUP BY is_holiday
"""

SALES_BY_DATE_AND_HOLIDAY_SQL = f"""
SELECT week, is_holiday, sum(weekly_sales) AS total_sales, count(*)::BIGINT AS n_rows
FROM ({CURRENT_SALES_SQL}) GROUP BY week, is_holiday
"""

TOP_STORES_BY_SALES_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_sales DESC, store))::INT AS rank, store, total_sales
FROM (SELECT store, sum(weekly_sales) AS total_sales FROM ({CURRENT_SALES_SQL}) GROUP BY store)
ORDER BY rank LIMIT 10
"""

TOP_STORES_BY_DEPARTMENTS_SQL = """
SELECT (row_number() OVER (ORDER BY n_depts DESC, store))::INT AS rank, store, n_depts
FROM (SELECT store, count(DISTINCT dept)::BIGINT AS n_depts FROM weekly_sales GROUP BY store)
ORDER BY rank LIMIT 10
"""

YEARLY_SALES_SQL = f"""
SELECT year(week)::INT AS year, sum(weekly_sales) AS total_sales, avg(weekly_sales) AS mean_sales,
       count(*)::BIGINT AS n_rows,
       (row_number() OVER (ORDER BY sum(weekly_sales) DESC, year(week)))::INT AS rank_by_total
FROM ({CURRENT_SALES_SQL}) GROUP BY year(week)
"""

STORES_PER_TYPE_SQL = """
SELECT type, count(DISTINCT store)::BIGINT AS n_stores, avg(size) AS mean_size FROM retail_stores GROUP BY type
"""

LARGEST_STORES_SQL = """
SELECT (row_number() OVER (ORDER BY size DESC, store))::INT AS rank, store, type, size
FROM retail_stores ORDER BY rank LIMIT 10
"""

STORE_HOLIDAY_MEAN_SALES_SQL = f"""
SELECT store, mean_holiday, mean_other,
       CASE WHEN mean_other <> 0 THEN mean_holiday / mean_other END AS lift
FROM (SELECT store, avg(CASE WHEN is_holiday THEN weekly_sales END) AS mean_holiday,
             avg(CASE WHEN NOT is_holiday THEN weekly_sales END) AS mean_other
      FROM ({CURRENT_SALES_SQL}) GROUP BY store)
"""

STORE_TYPE_MEAN_SHARE_SQL = f"""
SELECT type, avg(weekly_sales) AS mean_sales, avg(weekly_sales) / sum(avg(weekly_sales)) OVER () AS share
FROM ({CURRENT_SALES_SQL}) s JOIN retail_stores USING (store) GROUP BY type
"""

HOLIDAY_FLAG_AGREEMENT_SQL = f"""
SELECT count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE s.is_holiday IS DISTINCT FROM w.is_holiday)::BIGINT AS n_mismatch,
       count(*) FILTER (WHERE s.is_holiday IS DISTINCT FROM w.is_holiday) = 0 AS all_equal
FROM ({CURRENT_SALES_SQL}) s JOIN ({CURRENT_STORE_WEEKS_SQL}) w USING (store, week)
"""

STORE_WEEKS_MERGE_SQL = f"""
SELECT store, week, temperature, fuel_price, markdown1, markdown2, markdown3, markdown4, markdown5, cpi,
       unemployment, is_holiday, updated_at
FROM ({CURRENT_STORE_WEEKS_SQL})
"""

STORE_WEEKS_IMPUTED_SQL = f"""
WITH cur AS ({CURRENT_STORE_WEEKS_SQL}),
f AS (SELECT median(markdown1) m1, median(markdown2) m2, median(markdown3) m3, median(markdown4) m4,
             median(markdown5) m5, avg(cpi) c, median(unemployment) u FROM cur)
SELECT store, week, coalesce(markdown1, m1) AS markdown1, coalesce(markdown2, m2) AS markdown2,
       coalesce(markdown3, m3) AS markdown3, coalesce(markdown4, m4) AS markdown4,
       coalesce(markdown5, m5) AS markdown5, coalesce(cpi, c) AS cpi, coalesce(unemployment, u) AS unemployment
FROM cur, f
"""

WEEKLY_SALES_TREND_SQL = f"""
SELECT type, week, count(*)::BIGINT AS n, avg(weekly_sales) AS mean_sales,
       CASE WHEN count(*) >= 2 THEN avg(weekly_sales) - 1.96 * stddev_samp(weekly_sales) / sqrt(count(*)) END AS lower,
       CASE WHEN count(*) >= 2 THEN avg(weekly_sales) + 1.96 * stddev_samp(weekly_sales) / sqrt(count(*)) END AS upper
FROM ({CURRENT_SALES_SQL}) s JOIN retail_stores USING (store) GROUP BY type, week
"""

SEASONAL_SALES_PROFILE_SQL = f"""
WITH s AS ({CURRENT_SALES_SQL})
SELECT 'year' AS level, 'CY' || year(week) AS label, year(week)::INT AS sort_order,
       avg(weekly_sales) AS mean_sales, count(*)::BIGINT AS n_rows FROM s GROUP BY 2, 3
UNION ALL
SELECT 'quarter', 'Q' || quarter(week), quarter(week)::INT, avg(weekly_sales), count(*)::BIGINT FROM s GROUP BY 2, 3
UNION ALL
SELECT 'month', monthname(week), month(week)::INT, avg(weekly_sales), count(*)::BIGINT FROM s GROUP BY 2, 3
UNION ALL
SELECT 'weekday', dayname(week), isodow(week)::INT, avg(weekly_sales), count(*)::BIGINT FROM s GROUP BY 2, 3
"""


# ---------------------------------------------------------------- markdown as a ranking score

def holiday_markdown_scores(table: DataFrame) -> DataFrame:
    """Holiday-week rows with score = total markdown and label = above-mean sales."""
    score = sum((F.col(c) for c in MARKDOWNS[1:]), F.col(MARKDOWNS[0]))
    return table.filter(F.col("is_holiday") == 1).select(score.alias("score"), F.col("sales_status").alias("label"))


def _markdown_counts(spark: SparkSession, base: str) -> DataFrame:
    return curves.score_counts(holiday_markdown_scores(retail_feature_table(spark, base)), "score", "label")


def markdown_score_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """ROC curve of total markdown as a score for above-mean holiday sales."""
    return curves.roc_points(_markdown_counts(spark, base))


def markdown_score_pr_curve(spark: SparkSession, base: str) -> DataFrame:
    """Precision-recall curve of total markdown as a score for above-mean holiday sales."""
    return curves.pr_points(_markdown_counts(spark, base))


def markdown_score_summary(spark: SparkSession, base: str) -> DataFrame:
    """ROC area, average precision and trapezoid PR area of total markdown as a score."""
    return curves.curve_areas(_markdown_counts(spark, base))


def sales_random_split(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Every retail feature-table row assigned to 'train' or 'test' (exactly ceil(0.2·n) test)."""
    keys = ["store", "dept", "date"]
    table = retail_feature_table(spark, base).select(*keys)
    return sampling.random_split(table, keys, 0.2, seed).select(*keys, "split")


# ---------------------------------------------------------------- forecast and markdown response

def forecast_sales(history: DataFrame, first_week: Column, horizon: int = 52) -> DataFrame:
    """Weekly sales of every (store, dept) series for ``horizon`` weeks, from a level-plus-season model of ``history``.

    The model is fitted with two aggregates: each series' mean level, and, per department and week of the year, the mean
    deviation of its series from their levels (pooled over stores, so a series with a short history still gets a seasonal
    shape).  A forecast is level plus the seasonal deviation of its department and week (0 when unseen).
    """
    levels = history.groupBy("store", "dept").agg(F.avg("weekly_sales").alias("level"))
    season = (history.join(levels, ["store", "dept"]).groupBy("dept", F.weekofyear("week").alias("woy"))
              .agg(F.avg(F.col("weekly_sales") - F.col("level")).alias("season")))
    weeks = F.sequence(first_week, F.date_add(first_week, 7 * (horizon - 1)), F.expr("INTERVAL 7 DAYS"))
    future = levels.select("store", "dept", "level", F.explode(weeks).alias("week")).withColumn("woy", F.weekofyear("week"))
    return future.join(season, ["dept", "woy"], "left").select(
        "store", "dept", "week", (F.col("level") + F.coalesce(F.col("season"), F.lit(0.0))).alias("predicted_sales"))


def weekly_sales_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next year's weekly sales of every series, from the Friday after the last week in the data on."""
    s = _sales(spark, base)
    last = s.agg(F.max("week").alias("w")).first()["w"]
    return forecast_sales(s, F.date_add(F.lit(last), 7)).select(
        "store", "dept", "week", dates.holiday_week(F.col("week")).alias("is_holiday"), "predicted_sales")


def backtest(sales: DataFrame, first_week: datetime.date, horizon: int = 52, holiday_weight: float = 5.0) -> DataFrame:
    """Errors of a forecast from the weeks before ``first_week``, and of repeating the year before, by department.

    Counts rows whose series also has sales 364 days earlier; errors in holiday weeks weigh ``holiday_weight``.
    """
    start = F.lit(first_week)
    forecast = forecast_sales(sales.where(F.col("week") < start), start, horizon)
    year_before = sales.select("store", "dept", F.date_add("week", 364).alias("week"), F.col("weekly_sales").alias("last_year"))
    scored = sales.where(F.col("week") >= start).join(year_before, ["store", "dept", "week"]).join(forecast, ["store", "dept", "week"])
    w = F.when(F.col("is_holiday"), holiday_weight).otherwise(1.0)

    def error(guess: str) -> Column:
        return F.sum(w * F.abs(F.col("weekly_sales") - F.col(guess))) / F.sum(w)
    return scored.groupBy("dept").agg(F.count("*").alias("n_rows"), F.count_if(F.col("is_holiday")).alias("n_holiday"),
                                      error("predicted_sales").alias("wmae_model"), error("last_year").alias("wmae_last_year"))


def sales_forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """The yearly forecast tested on the 52 weeks up to 26 October 2012."""
    return backtest(_sales(spark, base), datetime.date(2011, 11, 4))


def holiday_uplift(sales: DataFrame, days: int = 28) -> DataFrame:
    """Sales in each holiday's weeks next to the mean of the same series' ordinary weeks within ``days``, by department."""
    holiday = dates.holiday_name(F.col("week"))
    near = Window.partitionBy("store", "dept").orderBy(F.unix_date("week")).rangeBetween(-days, days)
    baseline = F.avg(F.when(F.col("holiday").isNull(), F.col("weekly_sales"))).over(near)
    rows = sales.withColumn("holiday", holiday).withColumn("baseline", baseline).where("holiday is not null and baseline is not null")
    return rows.groupBy("dept", "holiday").agg(
        F.count("*").alias("n_rows"), F.sum("weekly_sales").alias("holiday_sales"), F.sum("baseline").alias("baseline_sales"),
        F.when(F.sum("baseline") > 0, F.sum("weekly_sales") / F.sum("baseline")).alias("ratio"))


def holiday_sales_uplift(spark: SparkSession, base: str) -> DataFrame:
    """How far each department's sales rise in each big holiday, against the weeks around it."""
    return holiday_uplift(_sales(spark, base))


def markdown_effect(sales: DataFrame, store_weeks: DataFrame) -> DataFrame:
    """Per department, how holiday-week sales move with markdown inside each store.

    Sales and total markdown are taken as differences from the store's own mean
    over its holiday weeks in that department, so large stores with large
    markdowns make no slope by themselves.  Weeks without any recorded markdown
    are left out, not filled; a missing part of a recorded total counts as 0.
    Returns the slope (sales per unit of markdown), its standard error, t ratio
    and r² over ``n`` rows of ``n_stores`` stores, ranked by slope.  Without
    spread or spare degrees of freedom the line is null.
    """
    total = sum((F.coalesce(c, F.lit(0.0)) for c in MARKDOWNS[1:]), F.coalesce(MARKDOWNS[0], F.lit(0.0)))
    recorded = (current_store_weeks(store_weeks).where(F.coalesce(*MARKDOWNS).isNotNull())
                .select("store", "week", total.alias("markdown")))
    rows = (current_sales(sales).where("is_holiday and weekly_sales is not null")
            .select("store", "dept", "week", "weekly_sales").join(recorded, ["store", "week"]))
    # Sums of squares around each store's own means add up to those of the department.
    y, x = F.col("weekly_sales"), F.col("markdown")
    per_store = rows.groupBy("dept", "store").agg(F.count("*").alias("n"), F.regr_sxx(y, x).alias("sxx"),
                                                  F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"))
    per_dept = per_store.groupBy("dept").agg(F.sum("n").alias("n"), F.count("*").alias("n_stores"),
                                             *[F.sum(c).alias(c) for c in ("sxx", "syy", "sxy")])
    spare = F.col("n") - F.col("n_stores") - 1
    sxx, syy, sxy = F.col("sxx"), F.col("syy"), F.col("sxy")
    ok = (spare > 0) & (sxx > 0)
    slope = F.when(ok, sxy / sxx)
    error = F.when(ok, F.sqrt(F.greatest(syy - sxy * sxy / sxx, F.lit(0.0)) / spare / sxx))
    rank = F.row_number().over(Window.orderBy(F.col("slope").desc_nulls_last(), F.col("dept")))
    return (per_dept.select("dept", "n", "n_stores", slope.alias("slope"), error.alias("slope_se"),
                            F.try_divide(slope, error).alias("t_stat"),
                            F.when(ok & (syy > 0), sxy * sxy / (sxx * syy)).alias("r2"))
            .withColumn("rank", rank.cast("int")))


def department_markdown_effect(spark: SparkSession, base: str) -> DataFrame:
    """Which departments' holiday-week sales respond to markdowns, and by how much."""
    return markdown_effect(_read(spark, base, "weekly_sales"), _read(spark, base, "store_weeks"))

HOLIDAY_SALES_UPLIFT_SQL = f"""
WITH h(holiday, week) AS (VALUES
  ('super_bowl', DATE '2010-02-12'), ('super_bowl', DATE '2011-02-11'), ('super_bowl', DATE '2012-02-10'),
  ('labor_day', DATE '2010-09-10'), ('labor_day', DATE '2011-09-09'), ('labor_day', DATE '2012-09-07'),
  ('thanksgiving', DATE '2010-11-26'), ('thanksgiving', DATE '2011-11-25'),
  ('christmas', DATE '2010-12-31'), ('christmas', DATE '2011-12-30')),
s AS ({CURRENT_SALES_SQL}),
b AS (SELECT s.store, s.dept, h.holiday, s.week, any_value(s.weekly_sales) AS sales, avg(o.weekly_sales) AS baseline
      FROM s JOIN h USING (week) JOIN s o ON o.store = s.store AND o.dept = s.dept AND abs(o.week - s.week) <= 28
      WHERE o.week NOT IN (SELECT week FROM h) GROUP BY ALL)
SELECT dept, holiday, count(*)::BIGINT AS n_rows, sum(sales) AS holiday_sales, sum(baseline) AS baseline_sales,
       CASE WHEN sum(baseline) > 0 THEN sum(sales) / sum(baseline) END AS ratio
FROM b GROUP BY dept, holiday
"""

SALES_FORECAST_BACKTEST_SQL = f"""
WITH s AS ({CURRENT_SALES_SQL}), past AS (SELECT * FROM s WHERE week < DATE '2011-11-04'),
levels AS (SELECT store, dept, avg(weekly_sales) AS level FROM past GROUP BY store, dept),
season AS (SELECT dept, weekofyear(week) AS woy, avg(weekly_sales - level) AS season
           FROM past JOIN levels USING (store, dept) GROUP BY dept, weekofyear(week)),
scored AS (SELECT s.dept, s.is_holiday, CASE WHEN s.is_holiday THEN 5 ELSE 1 END AS w,
                  abs(s.weekly_sales - level - coalesce(season, 0)) AS model, abs(s.weekly_sales - p.weekly_sales) AS last_year
           FROM s JOIN s p ON p.store = s.store AND p.dept = s.dept AND p.week = s.week - 364
           JOIN levels l ON l.store = s.store AND l.dept = s.dept
           LEFT JOIN season n ON n.dept = s.dept AND n.woy = weekofyear(s.week) WHERE s.week >= DATE '2011-11-04')
SELECT dept, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE is_holiday)::BIGINT AS n_holiday,
       sum(w * model) / sum(w) AS wmae_model, sum(w * last_year) / sum(w) AS wmae_last_year
FROM scored GROUP BY dept
"""

STORE_WEEKS_NULL_PROFILE_SQL = null_profile_sql("store_weeks", [f.name for f in STORE_WEEKS.fields])
STORE_WEEKS_DESCRIBE_SQL = describe_sql(f"({CURRENT_STORE_WEEKS_SQL})", STORE_WEEK_FIGURES)
