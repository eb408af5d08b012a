"""Repeatable pseudo-random numbers keyed by row identity.

``rand(seed)`` depends on partitioning and row order.  A seeded hash of the
row key does not, so samples, splits and folds are the same however the input
is partitioned and however often the job is rerun.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)


def hash_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A number in [0, 1) determined by ``seed``, ``salt`` and the key columns.

    The salt keeps different operators (sample, split, folds) uncorrelated when
    they share a seed.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(f"{salt}:{seed}"), *cols)
    # Keep 52 bits so the value is exact in a double.
    return F.shiftrightunsigned(h, 12).cast("double") / F.lit(_TWO_52)
