"""Recoding and fixed-level dummy columns.

Dummy sets are declared up front (name → accepted raw values) so the output
schema never depends on the data: an unseen value gives zeros in every dummy
of its group instead of a new column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dummy(col: Column, values: Sequence[str | None]) -> Column:
    """1 when ``col`` equals one of ``values`` exactly (None matches null), else 0."""
    conds = []
    plain = [v for v in values if v is not None]
    if plain:
        conds.append(col.isin(plain))
    if any(v is None for v in values):
        conds.append(col.isNull())
    cond = conds[0]
    for c in conds[1:]:
        cond = cond | c
    return F.when(cond, 1).otherwise(0).cast("int")


def dummies(col: Column, prefix: str, levels: Mapping[str, Sequence[str | None]]) -> list[Column]:
    """One 0/1 column ``<prefix>_<level>`` per declared level."""
    return [dummy(col, vals).alias(f"{prefix}_{name}") for name, vals in levels.items()]


def recode(col: Column, mapping: Mapping[str, object]) -> Column:
    """Map listed values; anything unlisted (or null) becomes null."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(col == F.lit(k), F.lit(v)) if expr is None else expr.when(col == F.lit(k), F.lit(v))
    return expr
