"""Parse packed campaign export lines into typed contact fields.

Each line holds 21 fields separated by ``;``.  Quotes do not protect a
separator, so a plain ``split`` is the right tokenizer.  Lines with another
field count are rejected with a reason rather than silently padded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwise.functions.numeric import parse_plain_decimal

# Field names in file order.
FIELDS = ("age", "job", "marital", "education", "default", "housing", "loan", "contact", "month",
          "day_of_week", "duration", "campaign", "pdays", "previous", "poutcome", "emp_var_rate",
          "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed", "y")
NUMERIC_FIELDS = ("age", "duration", "campaign", "pdays", "previous", "emp_var_rate", "cons_price_idx",
                  "cons_conf_idx", "euribor3m", "nr_employed")
N_FIELDS = len(FIELDS)


def unquote(field: Column) -> Column:
    """Remove leading and trailing double quotes; spaces are kept."""
    return F.btrim(field, F.lit('"'))


def split_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_fields`` (the unquoted tokens) and ``_n_fields`` to every line."""
    tokens = F.split(F.col(line_col), ";", -1)
    return (lines.withColumn("_n_fields", F.size(tokens))
            .withColumn("_fields", F.transform(tokens, lambda t: unquote(t))))


def typed_columns(fields: Column) -> list[Column]:
    """The 21 contact columns from an array of unquoted tokens, numbers as doubles."""
    out = []
    for i, name in enumerate(FIELDS):
        raw = F.try_element_at(fields, F.lit(i + 1))
        out.append((parse_plain_decimal(raw) if name in NUMERIC_FIELDS else raw).alias(name))
    return out


def parse_contacts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows with source_file, rejected lines with a reason)."""
    split = split_fields(lines)
    good = split.filter(F.col("_n_fields") == N_FIELDS)
    accepted = good.select(*typed_columns(F.col("_fields")), "source_file")
    rejected = split.filter(F.col("_n_fields") != N_FIELDS).select(
        "line", "source_file", F.col("_n_fields").alias("n_fields"),
        F.format_string("expected %d fields, found %d", F.lit(N_FIELDS), F.col("_n_fields")).alias("reason"))
    return accepted, rejected


def record_text(fields: Column) -> Column:
    """The unquoted fields joined by ``;``: the identity of a contact for de-duplication."""
    return F.array_join(fields, ";")
