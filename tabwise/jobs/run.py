"""Command-line jobs: run one query over an input folder and write its result table.

    python -m tabwise.jobs.run credit_feature_table --input /data/tables --output /data/out/credit

The output is written with ``overwrite``, so re-running a job after a failure
replaces the table instead of appending to it.  ``store_weeks_merge`` and the two
sales streams keep their output instead: they merge the input into it, and a
stream takes only files that it has not read before.  Loads that validate input
rows also write the rejected rows, with a reason, next to the output
(``<output>_quarantine``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import functions as F

from tabwise.plans import (campaign, campaign_models, credit, credit_models, credit_outlook, retail, retail_history, retail_models,
                           retail_stream)
from tabwise.session import build_session
from tabwise.sources.campaign_lines import parse_contacts
from tabwise.sources.tables import read_table, table_path
from tabwise.streaming.sales_stream import run_sales_upsert

MODULES = (credit, credit_models, credit_outlook, campaign, campaign_models, retail, retail_history, retail_models, retail_stream)


def find_query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]:
            return fn
    raise SystemExit(f"unknown query: {name}")


def write_quarantine(spark, name: str, base: str, output: str) -> None:
    """Rejected input rows of the validating loads."""
    if name == "bank_contacts_validated_load":
        _, rejected = parse_contacts(read_table(spark, base, "bank_contacts"))
    elif name == "store_weeks_merge":
        sw = retail.with_week(read_table(spark, base, "store_weeks"))
        rejected = sw.filter(F.col("week").isNull()).drop("week").withColumn("reason", F.lit("unparseable date"))
    else:
        return
    rejected.write.mode("overwrite").parquet(output + "_quarantine")


def update_output(spark, name: str, base: str, output: str) -> bool:
    """Merge the input into an output that lasts across runs; false if the query has none."""
    if name == "store_weeks_merge":
        retail.merge_store_weeks(read_table(spark, base, "store_weeks"), output)
    elif name == "weekly_sales_stream_upsert":
        run_sales_upsert(spark, table_path(base, "weekly_sales"), read_table(spark, base, "retail_stores"), output)
    elif name == "store_week_sales_stream":
        run_sales_upsert(spark, table_path(base, "weekly_sales"), None, output, with_totals=True)
    else:
        return False
    return True


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", required=True, help="where to write the result table")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"tabwise-{args.query}", master=args.master)
    query = find_query(args.query)
    if not update_output(spark, args.query, args.input, args.output):
        query(spark, args.input).write.mode("overwrite").parquet(args.output)
    write_quarantine(spark, args.query, args.input, args.output)
    spark.stop()


if __name__ == "__main__":
    main()
