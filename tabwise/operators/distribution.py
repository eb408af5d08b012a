"""Distribution summaries: describe, quartiles and whiskers, histograms, densities, bands.

These are the numbers behind box plots, histograms and density plots, returned
as tables.  Scalar statistics (a minimum, a bin width) are computed by one
aggregate and passed back into the plan as literals; nothing row-sized
reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwise.operators.quantiles import exact_quantiles
from tabwise.operators.rows import explode_structs

QUARTILES = [0.25, 0.5, 0.75]


def _literal(quantile: list[float] | None, i: int) -> Column:
    return F.lit(quantile[i] if quantile else None).cast("double")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, mean, sample std, min, quartiles and max of each column over its non-null values."""
    data = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).checkpoint()
    quartiles = exact_quantiles(data, [F.col(c) for c in columns], QUARTILES)
    one = data.agg(*[f(c).alias(f"_{name}{i}") for i, c in enumerate(columns)
                     for name, f in (("n", F.count), ("mean", F.avg), ("sd", F.stddev_samp), ("min", F.min), ("max", F.max))])
    return explode_structs(one, [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"_n{i}").cast("bigint").alias("n"),
            F.col(f"_mean{i}").alias("mean"),
            F.col(f"_sd{i}").alias("std"),
            F.col(f"_min{i}").alias("min"),
            _literal(quartiles[i], 0).alias("q25"),
            _literal(quartiles[i], 1).alias("q50"),
            _literal(quartiles[i], 2).alias("q75"),
            F.col(f"_max{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ])


def box_stats(df: DataFrame, columns: Sequence[str], by: str | None = None, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts per column (and per value of ``by``).

    ``by`` is a class column with few values.  Each class and column becomes an
    expression of one wide aggregate, so a class with most of the rows is
    totalled by all tasks instead of by one.
    """
    data = df.select(*([by] if by else []), *columns).checkpoint()
    classes = [r[0] for r in data.where(F.col(by).isNotNull()).select(by).distinct().collect()] if by else [None]
    cells = [(g, c) for g in classes for c in columns]
    if not cells:
        classes, cells = [None], [(None, c) for c in columns]  # keeps the schema; dropped below
    values = [F.when(F.col(by) == F.lit(g), F.col(c)).cast("double") if g is not None else F.col(c).cast("double") for g, c in cells]
    quartiles = exact_quantiles(data, values, QUARTILES)
    aggs, structs = [], []
    for i, ((g, c), x) in enumerate(zip(cells, values)):
        q1, median, q3 = (_literal(quartiles[i], k) for k in range(3))
        lo, hi = q1 - F.lit(whisker) * (q3 - q1), q3 + F.lit(whisker) * (q3 - q1)
        aggs += [F.count(x).alias(f"_n{i}"), F.min(F.when(x >= lo, x)).alias(f"_lw{i}"),
                 F.max(F.when(x <= hi, x)).alias(f"_uw{i}"), F.count_if((x < lo) | (x > hi)).alias(f"_out{i}")]
        structs.append(F.struct(
            F.lit(c).alias("column"),
            *([F.lit(g).cast(data.schema[by].dataType).alias(by)] if by else []),
            F.col(f"_n{i}").cast("bigint").alias("n"),
            q1.alias("q1"), median.alias("median"), q3.alias("q3"), (q3 - q1).alias("iqr"),
            F.col(f"_lw{i}").alias("lower_whisker"),
            F.col(f"_uw{i}").alias("upper_whisker"),
            F.col(f"_out{i}").cast("bigint").alias("n_outliers"),
        ))
    out = explode_structs(data.agg(*aggs), structs)
    return out.where(F.col(by).isNotNull()) if by else out


def iqr_outliers(df: DataFrame, column: str, keep: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Rows whose ``column`` lies beyond q1 − 1.5·IQR ('low') or q3 + 1.5·IQR ('high')."""
    x = F.col(column).cast("double")
    data = df.select(*dict.fromkeys([*keep, column])).checkpoint()
    q = exact_quantiles(data, [x], [0.25, 0.75])[0]
    if q is None:
        return data.select(*keep, F.lit(None).cast("string").alias("side")).limit(0)
    lo, hi = q[0] - whisker * (q[1] - q[0]), q[1] + whisker * (q[1] - q[0])
    side = F.when(x < F.lit(lo), "low").when(x > F.lit(hi), "high")
    return data.select(*keep, side.alias("side")).filter(F.col("side").isNotNull())


def _minmax(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float] | None]:
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    row = df.agg(*aggs).first()
    out: dict[str, tuple[float, float] | None] = {}
    for i, c in enumerate(columns):
        lo, hi = row[f"_lo{i}"], row[f"_hi{i}"]
        if lo is None:
            out[c] = None
        elif lo == hi:
            out[c] = (float(lo) - 0.5, float(hi) + 0.5)
        else:
            out[c] = (float(lo), float(hi))
    return out


def bin_index(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Equal-width bin 1..bins of [lo, hi]; the last bin is closed; null outside or for null x.

    The division can miss by one where x lies on an edge, so its result is compared with the edges lo + b·width.
    """
    width = (hi - lo) / bins
    below = F.floor((x - F.lit(lo)) / F.lit(width))
    edge = lambda b: F.lit(lo) + b * F.lit(width)
    below = F.when(x < edge(below), below - 1).when(x >= edge(below + 1), below + 1).otherwise(below)
    b = F.least(below.cast("int") + F.lit(1), F.lit(bins))
    return F.when((x >= F.lit(lo)) & (x <= F.lit(hi)), b)


def _bin_grid(spark: SparkSession, ranges: dict[str, tuple[float, float] | None], bins: int | dict[str, int]) -> DataFrame:
    rows = []
    for c, r in ranges.items():
        if r is None:
            continue
        k = bins[c] if isinstance(bins, dict) else bins
        lo, hi = r
        w = (hi - lo) / k
        for b in range(1, k + 1):
            rows.append((c, b, lo + (b - 1) * w, hi if b == k else lo + b * w))
    schema = T.StructType([
        T.StructField("column", T.StringType()), T.StructField("bin", T.IntegerType()),
        T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width histogram of each column from its min to its max, empty bins included.

    Nulls are dropped.  A constant column is widened by 0.5 each way.  The
    per-row bin numbers are counted with a partial aggregate, so the shuffle
    carries one row per column and bin from each task.
    """
    ranges = _minmax(df, columns)
    live = [c for c in columns if ranges[c] is not None]
    spark = df.sparkSession
    grid = _bin_grid(spark, ranges, bins)
    if not live:
        return grid.withColumn("n", F.lit(0).cast("bigint"))
    binned = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 bin_index(F.col(c).cast("double"), ranges[c][0], ranges[c][1], bins).alias("bin"))
        for c in live
    ]))).filter(F.col("bin").isNotNull())
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, ["column", "bin"], "left")
            .select("column", "bin", "lower", "upper",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def auto_bin_count(n: int, lo: float, hi: float, q1: float, q3: float) -> int:
    """Bin count from the narrower of Sturges and Freedman–Diaconis widths."""
    r = hi - lo
    if r == 0 or n == 0:
        return 1
    sturges = r / (math.log2(n) + 1.0)
    iqr = q3 - q1
    width = sturges if iqr == 0 else min(sturges, 2.0 * iqr * n ** (-1.0 / 3.0))
    return max(1, math.ceil(r / width))


def auto_histogram(df: DataFrame, column: str) -> DataFrame:
    """Histogram whose bin count is chosen from the data (Sturges vs Freedman–Diaconis)."""
    x = F.col(column).cast("double")
    df = df.select(column).checkpoint()
    row = df.agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    spark = df.sparkSession
    if not row["n"]:
        return _bin_grid(spark, {column: None}, 1).drop("column").withColumn("n", F.lit(0).cast("bigint"))
    lo, hi = float(row["lo"]), float(row["hi"])
    k = auto_bin_count(int(row["n"]), lo, hi, *exact_quantiles(df, [x], [0.25, 0.75])[0])
    ranges = {column: (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)}
    grid = _bin_grid(spark, ranges, k)
    lo2, hi2 = ranges[column]
    counts = (df.select(bin_index(x, lo2, hi2, k).alias("bin"))
              .filter(F.col("bin").isNotNull())
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    return (grid.join(counts, ["bin"], "left")
            .select("bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def kernel_density(df: DataFrame, columns: Sequence[str], by: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density per column and class on a shared grid, Scott bandwidth.

    h = sample std · n^(−1/5) per class; density(x) = Σ φ((x − xi)/h) / (n·h).
    Rows are first reduced to (column, class, value, count) so each distinct
    value is evaluated once on the grid; the grid (``points`` values) is fixed
    and small.
    """
    ranges = {}
    row = df.agg(*[f(F.col(c).cast("double")).alias(f"_{f.__name__}{i}")
                   for i, c in enumerate(columns) for f in (F.min, F.max)]).first()
    for i, c in enumerate(columns):
        ranges[c] = (row[f"_min{i}"], row[f"_max{i}"])
    longv = df.select(F.col(by).alias("_g"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns
    ]))).filter(F.col("v").isNotNull() & F.col("_g").isNotNull())
    stats = longv.groupBy("column", "_g").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"))
    stats = stats.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    distinct = longv.groupBy("column", "_g", "v").agg(F.count(F.lit(1)).alias("w"))
    lo = F.element_at(F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(ranges[c][0]))]), F.col("column"))
    hi = F.element_at(F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(ranges[c][1]))]), F.col("column"))
    step = (hi - lo) / F.lit(points - 1)
    grid_x = F.when(F.col("point") == points - 1, hi).otherwise(lo + F.col("point") * step)
    joined = distinct.join(stats.filter(F.col("n") >= 2), ["column", "_g"])
    pts = joined.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    pts = pts.withColumn("x", grid_x)
    z = F.try_divide(F.col("x") - F.col("v"), F.col("h"))
    kern = F.col("w") * F.exp(-z * z / 2.0)
    dens = (pts.groupBy("column", "_g", "point", "x", "n", "h")
            .agg(F.sum(kern).alias("_s")))
    out = dens.select(
        "column", F.col("_g").alias(by), F.col("point").cast("int").alias("point"), "x",
        F.when(F.col("h") > 0, F.col("_s") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))))
        .alias("density"))
    return out


def mean_band(df: DataFrame, keys: Sequence[str], value: str, z: float = 1.96) -> DataFrame:
    """Mean per group with a normal-approximation band mean ± z·s/√n (null when n < 2)."""
    x = F.col(value).cast("double")
    agg = df.groupBy(*keys).agg(F.count(x).alias("n"), F.avg(x).alias("mean_sales"),
                                F.stddev_samp(x).alias("_sd"))
    half = F.lit(z) * F.col("_sd") / F.sqrt(F.col("n").cast("double"))
    return agg.select(*keys, F.col("n").cast("bigint").alias("n"), "mean_sales",
                      F.when(F.col("n") >= 2, F.col("mean_sales") - half).alias("lower"),
                      F.when(F.col("n") >= 2, F.col("mean_sales") + half).alias("upper"))


def scatter_grid(df: DataFrame, pairs: Sequence[tuple[str, str]], by: str, bins: int = 20) -> DataFrame:
    """Binned joint counts of each (x, y) pair per ``by`` value; only non-empty cells."""
    cols = sorted({c for p in pairs for c in p})
    ranges = _minmax(df, cols)
    structs = []
    for xname, yname in pairs:
        if ranges[xname] is None or ranges[yname] is None:
            continue
        xb = bin_index(F.col(xname).cast("double"), *ranges[xname], bins)
        yb = bin_index(F.col(yname).cast("double"), *ranges[yname], bins)
        structs.append(F.struct(F.lit(xname).alias("x"), F.lit(yname).alias("y"),
                                xb.alias("x_bin"), yb.alias("y_bin")))
    cells = (df.select(F.col(by).alias(by), F.inline(F.array(*structs)))
             .filter(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull()))
    return (cells.groupBy("x", "y", by, "x_bin", "y_bin").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .select("x", "y", by, "x_bin", "y_bin", "n"))
