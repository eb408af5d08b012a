"""The streaming upsert equals the batch computation of current sales."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tabwise.plans import retail, retail_stream
from tabwise.sources.tables import WEEKLY_SALES, read_table
from tabwise.streaming.sales_stream import current_view, run_sales_upsert, totals_view


def test_stream_upsert_equals_batch(spark, odd_dir):
    streamed = retail_stream.weekly_sales_stream_upsert(spark, odd_dir)
    batch = retail.current_sales(read_table(spark, odd_dir, "weekly_sales"))
    stores = read_table(spark, odd_dir, "retail_stores").select("store").distinct()
    batch = batch.join(stores, "store", "left_semi").select(*streamed.columns)
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_store_week_totals_equal_batch(spark, odd_dir):
    totals = retail_stream.store_week_sales_stream(spark, odd_dir)
    cur = retail.current_sales(read_table(spark, odd_dir, "weekly_sales"))
    expect = (cur.groupBy("store", "week")
              .agg(F.sum("weekly_sales").alias("total_sales"), F.count("*").alias("n_depts")))
    got = {(r["store"], r["week"]): (round(r["total_sales"], 6), r["n_depts"]) for r in totals.collect()}
    exp = {(r["store"], r["week"]): (round(r["total_sales"], 6), r["n_depts"]) for r in expect.collect()}
    assert got == exp
    assert os.path.isdir(odd_dir)


def test_files_of_one_run_are_merged_together(spark, tmp_path):
    """However many files are new, each month is rewritten once."""
    rows = [(1, d, f"2012-0{m}-03", 10.0 * d + m, False, f"2012-1{d}-01 00:00:00") for m in (1, 2) for d in (0, 1, 2)]
    sales = spark.createDataFrame(rows, "store long, dept int, date string, weekly_sales double, is_holiday boolean, loaded_at string")
    sales = sales.select(*(F.col(f.name).cast(f.dataType) for f in WEEKLY_SALES.fields))
    sales.repartition(6).write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "sales"))
    paths = run_sales_upsert(spark, str(tmp_path / "sales"), None, str(tmp_path / "out"), with_totals=True)
    assert totals_view(spark, paths["totals"]).agg(F.sum("n_depts")).first()[0] == 6
    assert len(os.listdir(tmp_path / "sales")) > 2
    assert len([name for name in os.listdir(paths["quarantine"]) if name.startswith("epoch=")]) == 1


def test_latest_correction_wins_among_files_of_one_run(spark, tmp_path):
    """Corrections in several files leave one row; unknown stores are set aside in the same single batch."""
    rows = [(store, 1, "2012-01-06", float(day), False, f"2012-02-1{day} 00:00:00") for store in (1, 9) for day in (3, 1, 2)]
    sales = spark.createDataFrame(rows, "store long, dept int, date string, weekly_sales double, is_holiday boolean, loaded_at string")
    sales = sales.select(*(F.col(f.name).cast(f.dataType) for f in WEEKLY_SALES.fields))
    sales.write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "sales"))
    paths = run_sales_upsert(spark, str(tmp_path / "sales"), spark.createDataFrame([(1,)], "store long"), str(tmp_path / "out"))
    assert [(r["store"], r["weekly_sales"]) for r in current_view(spark, paths["sales"]).collect()] == [(1, 3.0)]
    assert spark.read.parquet(paths["quarantine"]).groupBy("epoch").count().collect() == [(0, 3)]
