"""Bootstrap bands for ratios of sums, resampling whole units such as stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.functions.hashing import hash_uniform

BLOCKS = 32


def growth_band(units: DataFrame, keys: Sequence[str], later: str, earlier: str, draws: int = 4096, level: float = 0.95, seed: int = 0) -> DataFrame:
    """Per group, ``lower`` and ``upper`` quantiles of sum(later) / sum(earlier) - 1 over resampled units.

    ``units`` has one row per unit and group.  Each draw takes as many units as the group has, with replacement.  Draws
    whose earlier sum isn't positive are ignored; if all are, the band is null.  A group travels as one array with an entry
    for each unit, in ``BLOCKS`` copies that make their share of the draws.
    """
    group = units.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(F.col(later).alias("later"), F.col(earlier).alias("earlier")))).alias("_units"))
    blocks = group.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))).repartition(BLOCKS, *keys, "_block")
    each = -(-draws // BLOCKS)
    drawn = blocks.withColumn("_draw", F.explode(F.sequence(F.col("_block") * each, F.col("_block") * each + each - 1)))
    size = F.size("_units")
    # Sorted, so that draws of the same units add up to the same number to the last bit.
    picks = F.array_sort(F.transform(F.sequence(F.lit(1), size), lambda i: F.floor(hash_uniform(seed, "bootstrap", *keys, F.col("_draw"), i) * size).cast("int")))

    def total(field: str):
        return F.aggregate("_picks", F.lit(0.0), lambda so_far, at: so_far + F.get("_units", at)[field])
    sums = drawn.withColumn("_picks", picks).select(*keys, total("later").alias("_later"), total("earlier").alias("_earlier"))
    growth = sums.select(*keys, F.when(F.col("_earlier") > 0, F.col("_later") / F.col("_earlier") - 1).alias("_growth"))
    tail = (1 - level) / 2
    return growth.groupBy(*keys).agg(*[F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY _growth)").alias(name)
                                       for name, share in (("lower", tail), ("upper", 1 - tail))])
