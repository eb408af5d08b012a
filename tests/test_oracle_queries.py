"""Each query with a SQL statement of its result matches DuckDB on the generated tables."""

from __future__ import annotations

import pytest

from tabwise.plans import campaign, credit, retail
from tests.oracle import assert_same_rows

CASES = [
    (credit.history_majority_label, credit.MAJORITY_LABEL_SQL),
    (credit.credit_vintage_curves, credit.VINTAGE_CURVES_SQL),
    (credit.bad_history_by_income_type, credit.BAD_HISTORY_BY_INCOME_TYPE_SQL),
    (credit.applicant_latest_record, credit.CURRENT_APPLICATIONS_SQL),
    (credit.credit_feature_table, credit.CREDIT_FEATURE_TABLE_SQL),
    (credit.occupation_counts, credit.OCCUPATION_COUNTS_SQL),
    (credit.credit_class_balance, credit.CREDIT_CLASS_BALANCE_SQL),
    (credit.credit_class_weights, credit.CREDIT_CLASS_WEIGHTS_SQL),
    (credit.applicant_income_outliers, credit.APPLICANT_INCOME_OUTLIERS_SQL),
    (credit.applicant_null_profile, credit.APPLICANT_NULL_PROFILE_SQL),
    (credit.applicant_describe, credit.APPLICANT_DESCRIBE_SQL),
    (retail.store_weeks_null_profile, retail.STORE_WEEKS_NULL_PROFILE_SQL),
    (retail.store_weeks_describe, retail.STORE_WEEKS_DESCRIBE_SQL),
    (campaign.bank_contacts_validated_load, campaign.VALIDATED_LOAD_SQL),
    (campaign.campaign_class_balance, campaign.CLASS_BALANCE_SQL),
    (retail.holiday_flag_agreement, retail.HOLIDAY_FLAG_AGREEMENT_SQL),
    (retail.holiday_mean_sales, retail.HOLIDAY_MEAN_SALES_SQL),
    (retail.sales_by_date_and_holiday, retail.SALES_BY_DATE_AND_HOLIDAY_SQL),
    (retail.seasonal_sales_profile, retail.SEASONAL_SALES_PROFILE_SQL),
    (retail.store_holiday_mean_sales, retail.STORE_HOLIDAY_MEAN_SALES_SQL),
    (retail.store_type_mean_share, retail.STORE_TYPE_MEAN_SHARE_SQL),
    (retail.top_stores_by_sales, retail.TOP_STORES_BY_SALES_SQL),
    (retail.top_stores_by_departments, retail.TOP_STORES_BY_DEPARTMENTS_SQL),
    (retail.yearly_sales, retail.YEARLY_SALES_SQL),
    (retail.holiday_sales_uplift, retail.HOLIDAY_SALES_UPLIFT_SQL),
    (retail.sales_forecast_backtest, retail.SALES_FORECAST_BACKTEST_SQL),
    (retail.stores_per_type, retail.STORES_PER_TYPE_SQL),
    (retail.largest_stores, retail.LARGEST_STORES_SQL),
    (retail.weekly_sales_trend, retail.WEEKLY_SALES_TREND_SQL),
    (retail.store_weeks_merge, retail.STORE_WEEKS_MERGE_SQL),
    (retail.store_weeks_imputed, retail.STORE_WEEKS_IMPUTED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    import os

    base = os.path.join(data_root, folder)
    assert_same_rows(query(spark, base), base, sql)
