"""Deliveries merged into lasting tables give the batch result, in any order and across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tabwise.plans import retail
from tabwise.sources.merged import read_merged
from tabwise.sources.tables import read_table
from tabwise.streaming.sales_stream import current_view, run_sales_upsert, totals_view


def test_deliveries_in_any_order_give_the_batch_result(spark, odd_dir, tmp_path):
    figures = read_table(spark, odd_dir, "store_weeks")
    first = F.xxhash64("store", "date", "updated_at") % 2 == 0
    expected = retail.store_weeks_merge(spark, odd_dir)
    for name, halves in (("a", (first, ~first)), ("b", (~first, first, ~first))):
        path = str(tmp_path / name)
        for half in halves:
            retail.merge_store_weeks(figures.where(half), path)
        found = read_merged(spark, path, expected.schema).select(*expected.columns)
        assert sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)


def test_merge_leaves_other_months_alone(spark, tmp_path):
    row = "bigint(1) AS store, '{}' AS date, {} AS temperature, 1D AS fuel_price, 1D AS markdown1, 1D AS markdown2, 1D AS markdown3, " \
          "1D AS markdown4, 1D AS markdown5, 1D AS cpi, 1D AS unemployment, true AS is_holiday, TIMESTAMP_NTZ'{}' AS updated_at"
    path = str(tmp_path / "weeks")
    for date, temperature, published in (("2011-01-07", "1D", "2011-02-01"), ("04/02/2011", "2D", "2011-02-09"),
                                         ("2011-02-04", "3D", "2011-02-08"), ("no date", "4D", "2012-01-01")):
        before = set(os.listdir(path + "/month=2011-01")) if date != "2011-01-07" else None
        retail.merge_store_weeks(spark.sql("SELECT " + row.format(date, temperature, published)), path)
        assert before is None or set(os.listdir(path + "/month=2011-01")) == before
    assert sorted(r[0] for r in spark.read.parquet(path).select("temperature").collect()) == [1.0, 2.0]


def test_a_restarted_stream_reads_new_files_only(spark, odd_dir, tmp_path):
    sales = read_table(spark, odd_dir, "weekly_sales")
    late = F.xxhash64("store", "dept", "loaded_at") % 2 == 0
    incoming, out = str(tmp_path / "incoming"), str(tmp_path / "out")
    for half in (late, ~late):
        sales.where(half).coalesce(1).write.mode("append").parquet(incoming)
        paths = run_sales_upsert(spark, incoming, None, out, with_totals=True)
    current = retail.current_sales(sales)
    assert sorted(current_view(spark, paths["sales"]).collect()) == sorted(current.select("store", "dept", "week", "weekly_sales", "is_holiday", "loaded_at").collect())
    totals = current.groupBy("store", "week").agg(F.round(F.sum("weekly_sales"), 4), F.count("*"))
    assert sorted(totals_view(spark, paths["totals"]).withColumn("total_sales", F.round("total_sales", 4)).collect()) == sorted(totals.collect())
    assert len(os.listdir(paths["quarantine"])) == 2
