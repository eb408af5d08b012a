"""Exact, repeatable sampling, splitting and fold assignment.

Which rows are chosen depends only on the seed and the row keys: each row
gets a seeded hash value in [0, 1) and rows are ranked by it (ties by key)
with the bucketed ranking of ``ordering``.  Sizes are exact, unlike
``sample``/``sampleBy``, and results do not change with partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.functions.hashing import hash_uniform
from tabwise.operators.ordering import hash_rank


def _ranked(df: DataFrame, keys: Sequence[str], seed: int, salt: str, groups: Sequence[str] = ()) -> DataFrame:
    withu = df.withColumn("_u", hash_uniform(seed, salt, *keys))
    return hash_rank(withu, "_u", keys, groups, rank_col="_rank")


def undersample(df: DataFrame, label: str, majority, n: int, keys: Sequence[str], seed: int = 42) -> DataFrame:
    """Every row of the other classes plus exactly min(n, count) rows of class ``majority``."""
    major = df.filter(F.col(label) == F.lit(majority))
    rest = df.filter(F.col(label) != F.lit(majority))
    chosen = _ranked(major, keys, seed, "undersample").filter(F.col("_rank") < n).drop("_u", "_rank")
    return rest.unionByName(chosen)


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class (a handful of values, gathered to plan quotas)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def largest_remainder_quotas(counts: dict, total: int) -> dict:
    """Split ``total`` across classes in proportion to ``counts``; leftovers by largest remainder, ties to the lower class."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    exact = {c: total * k / n for c, k in counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, label: str, keys: Sequence[str], test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` ('test'/'train'): ceil(fraction·n) test rows with class quotas by largest remainder."""
    counts = class_counts(df, label)
    n = sum(counts.values())
    quotas = largest_remainder_quotas(counts, math.ceil(test_fraction * n))
    ranked = _ranked(df, keys, seed, "stratified_split", [label])
    quota = F.element_at(F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))]), F.col(label))
    return (ranked.withColumn("split", F.when(F.col("_rank") < quota, "test").otherwise("train"))
            .drop("_u", "_rank"))


def random_split(df: DataFrame, keys: Sequence[str], test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ceil(fraction·n) rows are 'test', chosen by seeded hash order."""
    ranked = _ranked(df, keys, seed, "random_split")
    n = ranked.count()
    t = math.ceil(test_fraction * n)
    return ranked.withColumn("split", F.when(F.col("_rank") < t, "test").otherwise("train")).drop("_u", "_rank")


def assign_folds(df: DataFrame, keys: Sequence[str], k: int = 5, label: str | None = None,
                 seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k−1; within each class fold sizes differ by at most one."""
    groups = [label] if label else []
    ranked = _ranked(df, keys, seed, "folds", groups)
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_u", "_rank")
