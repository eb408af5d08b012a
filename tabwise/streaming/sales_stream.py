"""Weekly sales ingestion as Structured Streaming jobs.

``run_sales_upsert`` reads sales rows as a stream, validates them (week date
parses, store is known) and keeps one current row per (store, dept, week):
the row with the greatest ``loaded_at``, however late it arrives.  Each
micro-batch is merged into the current-sales table and rewrites only the months
that it has rows for.  A batch that is replayed after a restart changes nothing.
No event-time watermark is used: a correction may arrive months after its week
and must still win.

With totals, the months that a batch touched are also summed up again per store
and week, so a late row or a correction updates its week.

Tables and stream progress stay in the output folder: another run with the same
folder takes only files that are new.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwise.functions import dates
from tabwise.session import ensure_checkpoint_dir
from tabwise.sources.merged import PART, merge_into, read_merged, replace_parts
from tabwise.sources.tables import WEEKLY_SALES

KEY = ["store", "dept", "week"]
SALES_COLUMNS = ["store", "dept", "week", "weekly_sales", "is_holiday", "loaded_at"]
CURRENT_SALES = (StructType().add("store", "long").add("dept", "integer").add("week", "date").add("weekly_sales", "double")
                 .add("is_holiday", "boolean").add("loaded_at", "timestamp_ntz"))
TOTALS = StructType().add("store", "long").add("week", "date").add("total_sales", "double").add("n_depts", "long")


def validate(batch: DataFrame, stores: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with parsed ``week``, quarantined rows with a ``reason``); without ``stores`` any store is accepted."""
    parsed = batch.withColumn("week", dates.parse_date(F.col("date")))
    if stores is None:
        parsed = parsed.withColumn("_known", F.lit(True))
    else:
        parsed = parsed.join(stores.select("store").distinct().withColumn("_known", F.lit(True)), "store", "left")
    reason = (F.when(F.col("week").isNull(), "unparseable date")
              .when(F.col("_known").isNull(), "unknown store"))
    flagged = parsed.withColumn("reason", reason)
    accepted = flagged.filter(F.col("reason").isNull()).select(*SALES_COLUMNS)
    rejected = flagged.filter(F.col("reason").isNotNull()).drop("_known", "week")
    return accepted, rejected


def current_view(spark: SparkSession, table_path: str) -> DataFrame:
    """The current row of each (store, dept, week) merged so far."""
    return read_merged(spark, table_path, CURRENT_SALES).drop(PART)


def totals_view(spark: SparkSession, totals_path: str) -> DataFrame:
    """Total sales and department count per (store, week)."""
    return read_merged(spark, totals_path, TOTALS).drop(PART)


def _sales_stream(spark: SparkSession, sales_path: str, max_files: int | None) -> DataFrame:
    """Sales rows as a file stream: a folder of Parquet files, or one file (new files join later batches)."""
    reader = spark.readStream.schema(WEEKLY_SALES)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(sales_path):
        # A single file is matched through a one-file glob, which the file source accepts.
        sales_path = sales_path[:-1] + "[" + sales_path[-1] + "]"
    return reader.parquet(sales_path)


def run_sales_upsert(spark: SparkSession, sales_path: str, stores: DataFrame | None, out_dir: str,
                     with_totals: bool = False, max_files: int | None = None) -> dict[str, str]:
    """Run the upsert stream until the input is drained; return the table locations.

    A later run with the same ``out_dir`` goes on where this one stopped.  All new files make one
    micro-batch, so a run rewrites each month once however many files hold rows of it; ``max_files``
    cuts the run into smaller batches, each of which rewrites its months.
    """
    paths = {
        "sales": os.path.join(out_dir, "current_sales"),
        "quarantine": os.path.join(out_dir, "quarantine"),
        "totals": os.path.join(out_dir, "store_week_totals"),
        "checkpoint": os.path.join(out_dir, "_checkpoint"),
    }
    if stores is not None:
        stores = stores.select("store").distinct().cache()

    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        accepted, rejected = validate(batch, stores)
        months = merge_into(accepted, "week", paths["sales"], KEY, "loaded_at")
        rejected.write.mode("overwrite").parquet(os.path.join(paths["quarantine"], f"epoch={epoch}"))
        if with_totals and months:
            current = read_merged(batch.sparkSession, paths["sales"], CURRENT_SALES).where(F.col(PART).isin(months))
            replace_parts(current.groupBy("store", "week", PART).agg(F.sum("weekly_sales").alias("total_sales"), F.count("*").alias("n_depts")), paths["totals"])
        batch.unpersist()

    query = (_sales_stream(spark, sales_path, max_files).writeStream
             .foreachBatch(write_batch)
             .option("checkpointLocation", paths["checkpoint"])
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if stores is not None:
        stores.unpersist()
    return paths


def _fresh_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
