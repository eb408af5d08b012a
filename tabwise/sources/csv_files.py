"""Typed tables from CSV files, with a quarantine for records that don't fit.

Values may hold commas, line breaks, backslashes and doubled quotes inside quotes.
Every file starts with a header line.  Nothing is guessed from the data: the schema says
how many fields a record has and which of them are numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMAT = {"sep": ",", "quote": '"', "escape": '"', "header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^-?Infinity$|^NaN$"
_RECORD = "_record"


def _typed(text: Column, kind: T.DataType) -> Column:
    """``text`` as ``kind``; null if it is written in another way, such as ``1d`` or `` 7``."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.IntegralType):
        return F.when(text.rlike(WHOLE), text.try_cast(kind))
    if isinstance(kind, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.when(text.rlike(DECIMAL), text.try_cast(kind))
    return text.try_cast(kind)


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, missing: str = "NA") -> tuple[DataFrame, DataFrame]:
    """Rows of the CSV files at ``path``, and the records that don't fit ``schema`` with their text and the reason.

    Text that is empty or exactly ``missing`` is null, quoted or not.  Records with a wrong number of fields, or with text
    where a number belongs, go to the second table (``record``, ``reason``).
    """
    names = [field.name for field in schema]
    raw = T.StructType([T.StructField(n, T.StringType()) for n in [*names, _RECORD]])
    read = spark.read.options(**FORMAT, multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord=_RECORD).schema(raw).csv(path)
    text = {n: F.when(F.col(n).isin("", missing), None).otherwise(F.col(n)) for n in names}
    typed = read.select(_RECORD, F.struct(*(text[n].alias(n) for n in names)).alias("text"),
                        F.struct(*(_typed(text[f.name], f.dataType).alias(f.name) for f in schema)).alias("row"))
    wrong = F.concat_ws(", ", *(F.when(F.col(f"text.{n}").isNotNull() & F.col(f"row.{n}").isNull(), F.lit(n)) for n in names))
    reason = F.when(F.col(_RECORD).isNotNull(), "wrong number of fields").when(wrong != "", F.concat(F.lit("not a number: "), wrong))
    checked = typed.withColumn("reason", reason)
    rejected = checked.where("reason is not null").select(
        F.coalesce(_RECORD, F.to_csv("text", {k: str(v) for k, v in FORMAT.items()} | {"nullValue": missing})).alias("record"), "reason")
    return checked.where("reason is null").select("row.*"), rejected


def write_csv(df: DataFrame, path: str, missing: str = "NA") -> None:
    """Write files that ``read_csv`` brings back unchanged, apart from empty text."""
    df.write.options(**FORMAT, nullValue=missing, emptyValue="", quoteAll=True).mode("overwrite").csv(path)
