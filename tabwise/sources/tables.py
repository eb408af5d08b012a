"""Explicit schemas and readers for the six raw inputs.

Every reader passes a fixed ``StructType`` so that a job never depends on
schema inference, and so that a missing or retyped column fails at the scan
instead of deep inside a plan.  Only the columns a query selects are read:
Parquet column pruning and filter push-down apply as usual.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOAN_APPLICANTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("code_gender", T.StringType()),
    T.StructField("flag_own_car", T.StringType()),
    T.StructField("flag_own_realty", T.StringType()),
    T.StructField("cnt_children", T.IntegerType()),
    T.StructField("amt_income_total", T.DoubleType()),
    T.StructField("name_income_type", T.StringType()),
    T.StructField("name_education_type", T.StringType()),
    T.StructField("name_family_status", T.StringType()),
    T.StructField("name_housing_type", T.StringType()),
    T.StructField("days_birth", T.IntegerType()),
    T.StructField("days_employed", T.IntegerType()),
    T.StructField("flag_mobil", T.IntegerType()),
    T.StructField("flag_work_phone", T.IntegerType()),
    T.StructField("flag_phone", T.IntegerType()),
    T.StructField("flag_email", T.IntegerType()),
    T.StructField("occupation_type", T.StringType()),
    T.StructField("cnt_fam_members", T.DoubleType()),
    T.StructField("row_num", T.LongType()),
])

CREDIT_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("months_balance", T.IntegerType()),
    T.StructField("status", T.StringType()),
])

BANK_CONTACTS = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

RETAIL_STORES = T.StructType([
    T.StructField("store", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("size", T.IntegerType()),
])

STORE_WEEKS = T.StructType([
    T.StructField("store", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("fuel_price", T.DoubleType()),
    T.StructField("markdown1", T.DoubleType()),
    T.StructField("markdown2", T.DoubleType()),
    T.StructField("markdown3", T.DoubleType()),
    T.StructField("markdown4", T.DoubleType()),
    T.StructField("markdown5", T.DoubleType()),
    T.StructField("cpi", T.DoubleType()),
    T.StructField("unemployment", T.DoubleType()),
    T.StructField("is_holiday", T.BooleanType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

WEEKLY_SALES = T.StructType([
    T.StructField("store", T.LongType()),
    T.StructField("dept", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("weekly_sales", T.DoubleType()),
    T.StructField("is_holiday", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "loan_applicants": LOAN_APPLICANTS,
    "credit_history": CREDIT_HISTORY,
    "bank_contacts": BANK_CONTACTS,
    "retail_stores": RETAIL_STORES,
    "store_weeks": STORE_WEEKS,
    "weekly_sales": WEEKLY_SALES,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir`` (one Parquet dataset per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw input with its explicit schema."""
    from tabwise.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
