"""Streaming retail queries: current sales and store-week totals maintained from the sales stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwise.sources.tables import read_table, table_path
from tabwise.streaming.sales_stream import _fresh_dir, current_view, run_sales_upsert, totals_view


def weekly_sales_stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    """One current row per store, department and week after streaming every sales row."""
    out = _fresh_dir(spark, "sales-upsert")
    paths = run_sales_upsert(spark, table_path(base, "weekly_sales"), read_table(spark, base, "retail_stores"), out)
    return current_view(spark, paths["sales"]).select("store", "dept", "week", "weekly_sales", "is_holiday",
                                                      "loaded_at")


def store_week_sales_stream(spark: SparkSession, base: str) -> DataFrame:
    """Total current sales and department count per store and week, kept up to date by the stream."""
    out = _fresh_dir(spark, "store-week-totals")
    paths = run_sales_upsert(spark, table_path(base, "weekly_sales"), None, out, with_totals=True)
    return totals_view(spark, paths["totals"]).select("store", "week", "total_sales", "n_depts")
