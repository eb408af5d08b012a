"""Every summary query runs on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tabwise.plans import campaign, credit, credit_models, retail

QUERIES = [
    credit.history_majority_label, credit.bad_history_by_income_type, credit.applicant_latest_record,
    credit.credit_feature_table, credit.applicant_table_info, credit.applicant_null_profile,
    credit.applicant_distinct_counts, credit.applicant_describe, credit.occupation_counts,
    credit.applicant_indicator_shares, credit.applicant_histograms, credit.applicant_box_stats,
    credit.applicant_income_outliers, credit.applicant_correlations, credit.credit_class_balance,
    credit.credit_class_weights, credit.credit_class_density, credit.credit_undersample,
    credit.credit_stratified_split, credit.credit_folds, credit_models.credit_standardized,
    credit_models.credit_pca_projection, credit_models.credit_smote,
    campaign.bank_contacts_validated_load, campaign.campaign_feature_table, campaign.campaign_class_balance,
    campaign.campaign_indicator_shares, campaign.campaign_histograms, campaign.campaign_correlations,
    campaign.campaign_describe, campaign.campaign_box_stats, campaign.campaign_anova_scores,
    campaign.campaign_k_best, campaign.campaign_nearest_neighbours, campaign.campaign_knn_scores,
    campaign.campaign_pca_variance,
    retail.retail_feature_table, retail.seasonal_sales_profile, retail.weekly_sales_trend,
    retail.weekly_sales_auto_histogram, retail.weekly_sales_approx_quantiles, retail.store_department_count_approx,
    retail.store_weeks_null_profile, retail.store_weeks_describe, retail.store_weeks_fill_plan,
    retail.source_duplicate_counts, retail.retail_correlations, retail.sales_trend_lines, retail.sales_scatter_grid,
    retail.sales_f_scores, retail.markdown_score_roc_curve, retail.markdown_score_pr_curve,
    retail.markdown_score_summary, retail.sales_random_split, retail.weekly_sales_forecast,
    retail.department_markdown_effect,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_runs_on_odd_tables(spark, odd_dir, query):
    rows = query(spark, odd_dir).collect()
    assert isinstance(rows, list)


def test_class_balance_percent_sums_to_100(spark, odd_dir):
    rows = credit.credit_class_balance(spark, odd_dir).collect()
    assert sum(r["percent"] for r in rows) == pytest.approx(100.0)


def test_forecast_has_52_weeks_per_series(spark, sf01):
    f = retail.weekly_sales_forecast(spark, sf01)
    counts = {r["c"] for r in f.groupBy("store", "dept").count().withColumnRenamed("count", "c").collect()}
    assert counts == {52}
    assert f.filter("predicted_sales IS NULL OR isnan(predicted_sales)").count() == 0


def test_pca_coordinates_centred_and_uncorrelated(spark, sf01):
    import numpy as np

    rows = credit_models.credit_pca_projection(spark, sf01).collect()
    c = np.array([r["components"] for r in rows])
    assert np.abs(c.mean(0)).max() < 1e-8
    cov = np.cov(c.T)
    assert np.abs(cov - np.diag(np.diag(cov))).max() < 1e-6
