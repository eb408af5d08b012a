"""Global ranks and running totals without a single-partition window.

A window ordered over a whole table (or over a two-valued class column) runs
in one or two tasks.  Instead, rows are cut into ordered buckets, each bucket
is totalled, the small table of bucket totals gives every bucket its offset,
and the window runs inside each bucket.  Work per task is about n / buckets
rows, and the only thing gathered in one place is the table of bucket totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 200_000


def bucket_count(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Number of buckets so each holds about ``rows_per_bucket`` rows."""
    return max(1, -(-n_rows // rows_per_bucket))


def hash_rank(df: DataFrame, u: str, keys: Sequence[str], groups: Sequence[str] = (),
              buckets: int | None = None, rank_col: str = "rank") -> DataFrame:
    """0-based rank of each row within its group, ordered by the uniform value ``u`` then ``keys``.

    ``u`` must lie in [0, 1); it is cut into equal-width buckets, so buckets
    hold about the same number of rows and no bucket is hot.
    """
    groups = list(groups)
    if buckets is None:
        buckets = bucket_count(df.count())
    b = F.least(F.floor(F.col(u) * F.lit(buckets)).cast("int"), F.lit(buckets - 1))
    data = df.withColumn("_bucket", b)
    counts = data.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*groups, "_bucket").orderBy(F.col(u), *[F.col(k) for k in keys])
    return (data.join(offsets, [*groups, "_bucket"])
            .withColumn(rank_col, (F.col("_off") + F.row_number().over(within) - 1).cast("bigint"))
            .drop("_bucket", "_off"))


def running_totals(df: DataFrame, order: str, sums: Sequence[str], groups: Sequence[str] = (),
                   descending: bool = True, buckets: int | None = None) -> DataFrame:
    """Running sums of ``sums`` in ``order`` (distinct order values assumed per group).

    Adds ``cum_<col>`` for each summed column and ``position`` (1-based).
    Buckets are the parts of a range partitioning, so they are of similar size
    whatever the distribution, and their number follows the number of rows.
    """
    groups = list(groups)
    o = F.col(order).desc() if descending else F.col(order).asc()
    if buckets is None:
        df = df.checkpoint()
        buckets = bucket_count(df.count())
    # Range bounds come from a sample; written down, so that a recomputed task cannot move a row to another bucket.
    data = df.repartitionByRange(buckets, *groups, o).withColumn("_bucket", F.spark_partition_id()).checkpoint()
    counts = data.groupBy(*groups, "_bucket").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(f"_s_{c}") for c in sums])
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
                            *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums])
    within = Window.partitionBy(*groups, "_bucket").orderBy(o).rowsBetween(Window.unboundedPreceding, 0)
    out = data.join(offsets, [*groups, "_bucket"])
    out = out.withColumn("position", (F.col("_rows_before") + F.count(F.lit(1)).over(within)).cast("bigint"))
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.sum(c).over(within))
    return out.drop("_bucket", "_rows_before", *[f"_off_{c}" for c in sums])
