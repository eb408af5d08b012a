"""Physical plans stay JVM-side and push work into the scan."""

from __future__ import annotations

import pytest

from tabwise.plans import campaign, credit, retail


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [credit.credit_feature_table, credit.applicant_correlations,
                                   campaign.campaign_feature_table, retail.seasonal_sales_profile,
                                   retail.store_weeks_merge, credit.credit_folds])
def test_no_row_at_a_time_python(spark, sf01, query):
    text = plan_text(query(spark, sf01))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, sf01):
    df = credit.occupation_counts(spark, sf01)
    text = plan_text(df)
    scan = [line for line in text.splitlines() if "FileScan parquet" in line or "ReadSchema" in line]
    assert scan and all("amt_income_total" not in line for line in scan)


def test_filter_reaches_scan(spark, sf01):
    from pyspark.sql import functions as F

    from tabwise.sources.tables import read_table

    df = read_table(spark, sf01, "weekly_sales").filter(F.col("store") == 1).select("dept")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(store), EqualTo(store,1)]" in text


@pytest.mark.parametrize("query", [retail.markdown_score_summary, retail.store_weeks_fill_plan,
                                   credit.applicant_box_stats, credit.credit_class_balance])
def test_no_nested_loop_joins(spark, sf01, query):
    text = plan_text(query(spark, sf01))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
