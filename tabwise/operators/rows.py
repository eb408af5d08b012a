"""Helpers that turn one wide aggregate row into long result rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_structs(df: DataFrame, structs: Sequence[Column], keep: Sequence[str] = ()) -> DataFrame:
    """One output row per struct per input row, with the struct's fields as columns.

    Used to unpivot the single row of a wide ``agg`` into one row per column
    without another scan.
    """
    return df.select(*keep, F.inline(F.array(*structs)))
