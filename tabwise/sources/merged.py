"""Tables that deliveries are merged into: one current row per key, split into parts such as months.

A delivery rewrites only the parts that it has rows for.  Which row is current depends on the
rows alone, so deliveries may come in any order and more than once.  Spark moves rewritten
parts into place when the whole write has succeeded; after a failure, merge the delivery again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwise.operators.latest import latest_by

PART = "month"


def month_of(day: str) -> Column:
    """The part that a row belongs to."""
    return F.date_format(day, "yyyy-MM").alias(PART)


def read_merged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` with its part; empty if nothing has been merged yet."""
    schema = StructType([f for f in schema.fields if f.name != PART]).add(PART, "string")
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def parts_of(rows: DataFrame) -> list[str]:
    """The parts that ``rows`` touch: one short text for each month."""
    return [r[0] for r in rows.select(PART).distinct().collect()]


def replace_parts(rows: DataFrame, path: str) -> None:
    """Write ``rows`` in place of the parts that they belong to; other parts stay."""
    # Rebalancing gives each part few files, and a large part several tasks.
    rows.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path)


def merge_into(rows: DataFrame, day: str, path: str, keys: Sequence[str], newest: str) -> list[str]:
    """Merge ``rows`` into the table at ``path`` and return the rewritten parts.

    Per key the row with the greatest ``newest`` stays; the part follows from the date column ``day``, which must be one of the keys.
    """
    rows = rows.withColumn(PART, month_of(day))
    parts = parts_of(rows)
    if parts:
        old = read_merged(rows.sparkSession, path, rows.schema).where(F.col(PART).isin(parts))
        replace_parts(latest_by(old.unionByName(rows), [*keys, PART], [newest]).select(*rows.columns), path)
    return parts
