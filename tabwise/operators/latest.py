"""Keep the newest version of each keyed record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest.

    Written as ``max_by`` inside a hash aggregate rather than a window, so the
    map side keeps only the newest row per key before the shuffle.  A key that
    holds a large share of all rows is reduced in every map task, and its
    final merge sees one row per task.  Rows tied on the order columns must be
    copies (any of them is returned).
    """
    keys = list(keys)
    cols = [c for c in (columns or df.columns) if c not in keys]
    payload = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*keys)
            .agg(F.max_by(payload, ordering).alias("_latest"))
            .select(*keys, *[F.col("_latest." + c).alias(c) for c in cols]))
