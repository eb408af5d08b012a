"""Exact quantiles without gathering a column's distinct values in one task.

``percentile`` keeps one counter per distinct value in a single task.  Here a
mergeable sketch first brackets each wanted position; then only values inside
the bracket, a few thousandths of a per cent of the rows at most plus ties, are
counted and put in order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, values: Sequence[Column], probs: Sequence[float],
                    accuracy: int = 10000) -> list[list[float] | None]:
    """Quantiles of each expression over its non-null values, interpolated linearly at (n − 1)·p.

    An expression without values gives None.  ``df`` is read four times, so
    checkpoint it first if it is costly to compute.
    """
    values = [v.cast("double") for v in values]
    if not values:
        return []
    sizes = df.agg(*[F.count(v) for v in values]).first()
    found: dict[tuple[int, float], float] = {}
    slots = [(i, p) for i, n in enumerate(sizes) if n for p in dict.fromkeys(probs)]
    slack = 2 / accuracy
    while slots:
        found |= _inside_brackets(df, values, sizes, slots, slack, accuracy)
        slots = [s for s in slots if s not in found]
        slack *= 10  # only if the sketch was further off than it promises
    return [[found[i, p] for p in probs] if n else None for i, n in enumerate(sizes)]


def _inside_brackets(df: DataFrame, values: list[Column], sizes: Sequence[int], slots: list[tuple[int, float]],
                     slack: float, accuracy: int) -> dict[tuple[int, float], float]:
    """The quantiles of those slots (expression, probability) whose bracket holds their neighbours in order."""
    at = [(sizes[i] - 1) * p for i, p in slots]
    ranges = [(math.floor(k) / sizes[i] - slack, (math.floor(k) + 2) / sizes[i] + slack) for k, (i, _) in zip(at, slots)]
    # One sketch per expression gives the edges of all its slots, which follow one another.
    wanted: dict[int, list[float]] = {}
    for (i, _), (lo, hi) in zip(slots, ranges):
        wanted.setdefault(i, []).extend((max(0.0, lo), min(1.0, hi)))
    flat = [e for found in df.agg(*[F.percentile_approx(values[i], w, accuracy) for i, w in wanted.items()]).first() for e in found]
    edges = list(zip(flat[::2], flat[1::2]))
    # NaN is the greatest double in Spark's order.
    lows = [F.lit(e[0] if lo > 0 else -math.inf) for e, (lo, _) in zip(edges, ranges)]
    highs = [F.lit(e[1] if hi < 1 else math.nan) for e, (_, hi) in zip(edges, ranges)]
    below = df.agg(*[F.count_if(values[i] < low) for (i, _), low in zip(slots, lows)]).first()
    inside = df.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("slot"), F.when(values[i].between(lows[s], highs[s]), values[i]).alias("value"))
        for s, (i, _) in enumerate(slots)]))).where("value is not null")
    first = F.array(*[F.lit(math.floor(k) - b) for k, b in zip(at, below)])[F.col("slot")]
    until = F.sum("n").over(Window.partitionBy("slot").orderBy("value"))
    near = (inside.groupBy("slot", "value").agg(F.count("*").alias("n")).withColumn("until", until)
            .where((F.col("until") > first) & (F.col("until") - F.col("n") <= first + 1)).collect())
    out = {}
    for s, slot in enumerate(slots):
        rank, part = math.floor(at[s]) - below[s], at[s] % 1
        pair = [next((r["value"] for r in near if r["slot"] == s and r["until"] - r["n"] <= k < r["until"]), None)
                for k in (rank, rank + (part > 0))]
        if None not in pair:
            out[slot] = pair[0] if pair[0] == pair[1] else (1 - part) * pair[0] + part * pair[1]
    return out
