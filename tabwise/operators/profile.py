"""Data-quality profiles: types, missing values, distinct values and duplicates.

Each profile reads the table once with a single wide aggregate and unpivots
the one result row, so its cost is one scan whatever the column count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.functions.numeric import round_half_even
from tabwise.operators.rows import explode_structs


def table_info(df: DataFrame) -> DataFrame:
    """Type name, 1-based position and non-null count of every column, with the row count."""
    fields = df.schema.fields
    aggs = [F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)]
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    structs = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").cast("bigint").alias("non_null"),
            F.col("_rows").cast("bigint").alias("n_rows"),
        )
        for i, f in enumerate(fields)
    ]
    return explode_structs(one, structs)


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null count and percentage (2 decimals, half to even) per column."""
    cols = list(columns or df.columns)
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)]
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"_m{i}").cast("bigint").alias("n_missing"),
            round_half_even(F.try_divide(F.col(f"_m{i}") * F.lit(100.0), F.col("_rows"))).alias("percent_missing"),
        )
        for i, c in enumerate(cols)
    ]
    return explode_structs(one, structs)


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-null values per column, plus one when the column holds a null.

    Values are unpivoted to (column, text) pairs and de-duplicated in one
    shuffle, instead of one distinct aggregate per column.  Text compares
    exactly (case and spaces matter); other types compare by their cast to
    string, which is one-to-one for integers, doubles and booleans.
    """
    cols = list(columns or df.columns)
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_c"), F.col(c).cast("string").alias("_v")) for i, c in enumerate(cols)
    ])))
    counted = (pairs.distinct()
               .groupBy("_c")
               .agg(F.count("_v").alias("_nd"), F.max(F.col("_v").isNull().cast("int")).alias("_null")))
    names = F.array(*[F.lit(c) for c in cols])
    return counted.select(
        F.element_at(names, F.col("_c") + 1).alias("column"),
        (F.col("_nd") + F.col("_null")).cast("bigint").alias("n_distinct"),
    )


def duplicate_count(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Rows, distinct keys (nulls equal each other) and rows beyond the first per key.

    ``keys`` of None means the whole row.  Grouping treats nulls as one value,
    matching "duplicated" on a table with missing cells.
    """
    cols = list(keys or df.columns)
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_groups"),
    ).select(
        F.coalesce(F.col("n_rows"), F.lit(0).cast("bigint")).alias("n_rows"),
        "n_groups",
        (F.coalesce(F.col("n_rows"), F.lit(0).cast("bigint")) - F.col("n_groups")).alias("n_duplicates"),
    )
