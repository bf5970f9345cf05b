"""Every query with a DuckDB statement returns the same rows as DuckDB running that statement."""

import os

import pytest

from ledgerhouse import jobs
from ledgerhouse.plans import sql_statements as S

from duckdb_compare import assert_same_rows, duck_rows

CASES = {
    "load_bronze": S.LOAD_BRONZE_SQL,
    "refresh_warehouse": S.REFRESH_WAREHOUSE_SQL,
    "silver_payments": S.SILVER_PAYMENTS_SQL,
    "silver_users": S.SILVER_USERS_SQL,
    "silver_merchants": S.SILVER_MERCHANTS_SQL,
    "silver_currencies": S.SILVER_CURRENCIES_SQL,
    "silver_currency_rates": S.SILVER_CURRENCY_RATES_SQL,
    "dim_user": S.DIM_USER_SQL,
    "dim_merchant": S.DIM_MERCHANT_SQL,
    "dim_currency": S.DIM_CURRENCY_SQL,
    "dim_date": S.DIM_DATE_SQL,
    "fct_payments": S.FCT_PAYMENTS_SQL,
    "dim_currency_rate": S.DIM_CURRENCY_RATE_SQL,
    "fct_payments_daily_fx": S.FCT_PAYMENTS_DAILY_FX_SQL,
    "daily_payment_summary": S.DAILY_PAYMENT_SUMMARY_SQL,
    "daily_kpi": S.DAILY_KPI_SQL,
    "payment_funnel": S.PAYMENT_FUNNEL_SQL,
    "channel_failure_rate": S.CHANNEL_FAILURE_RATE_SQL,
    "gmv_by_country": S.GMV_BY_COUNTRY_SQL,
    "refund_rate_by_merchant_category": S.REFUND_RATE_BY_MERCHANT_CATEGORY_SQL,
    "vip_gmv_summary": S.VIP_GMV_SUMMARY_SQL,
    "currency_rate_impact": S.CURRENCY_RATE_IMPACT_SQL,
    "data_quality_audit": S.DATA_QUALITY_AUDIT_SQL,
    "average_order_value": S.AVERAGE_ORDER_VALUE_SQL,
    "daily_country_gmv": S.DAILY_COUNTRY_GMV_SQL,
    "daily_country_gmv_from_raw": S.DAILY_COUNTRY_GMV_FROM_RAW_SQL,
    "daily_country_gmv_raw_daily_rate": S.DAILY_COUNTRY_GMV_RAW_DAILY_RATE_SQL,
    "gmv_by_country_and_tier": S.GMV_BY_COUNTRY_AND_TIER_SQL,
    "top_merchants_by_gmv": S.TOP_MERCHANTS_BY_GMV_SQL,
    "monthly_gmv_by_category": S.MONTHLY_GMV_BY_CATEGORY_SQL,
    "daily_kpi_calendar": S.DAILY_KPI_CALENDAR_SQL,
    "currency_rate_impact_by_currency": S.CURRENCY_RATE_IMPACT_BY_CURRENCY_SQL,
    "payments_without_daily_rate": S.PAYMENTS_WITHOUT_DAILY_RATE_SQL,
    "quality_report": S.QUALITY_REPORT_SQL,
    "check_unique_payment_ids": S.CHECK_UNIQUE_PAYMENT_IDS_SQL,
    "check_not_null_amount_usd": S.CHECK_NOT_NULL_AMOUNT_USD_SQL,
    "check_accepted_status": S.CHECK_ACCEPTED_STATUS_SQL,
    "check_foreign_keys_resolve": S.CHECK_FOREIGN_KEYS_RESOLVE_SQL,
    "check_amounts_non_negative": S.CHECK_AMOUNTS_NON_NEGATIVE_SQL,
    "check_success_rate_range": S.CHECK_SUCCESS_RATE_RANGE_SQL,
    "check_gmv_wow_drop": S.CHECK_GMV_WOW_DROP_SQL,
    "check_dirty_rate": S.CHECK_DIRTY_RATE_SQL,
    "silver_repair_counts": S.SILVER_REPAIR_COUNTS_SQL,
    "status_normalization_breakdown": S.STATUS_NORMALIZATION_BREAKDOWN_SQL,
    "orphan_payment_keys": S.ORPHAN_PAYMENT_KEYS_SQL,
    "duplicate_payment_conflicts": S.DUPLICATE_PAYMENT_CONFLICTS_SQL,
    "payment_type_violations": S.PAYMENT_TYPE_VIOLATIONS_SQL,
    "report_layer_counts": S.REPORT_LAYER_COUNTS_SQL,
    "report_latest_kpi": S.REPORT_LATEST_KPI_SQL,
    "report_channel_failures": S.REPORT_CHANNEL_FAILURES_SQL,
    "report_top_countries": S.REPORT_TOP_COUNTRIES_SQL,
    "report_audit_headline": S.REPORT_AUDIT_HEADLINE_SQL,
    "report_fx_impact": S.REPORT_FX_IMPACT_SQL,
    "fact_month_partitions": S.FACT_MONTH_PARTITIONS_SQL,
    "merchant_daily_settlement": S.MERCHANT_DAILY_SETTLEMENT_SQL,
    "user_payment_recency": S.USER_PAYMENT_RECENCY_SQL,
    "gmv_anomaly_days": S.GMV_ANOMALY_DAYS_SQL,
    "refund_matching": S.REFUND_MATCHING_SQL,
    "double_charged_orders": S.DOUBLE_CHARGED_ORDERS_SQL,
    "rapid_payment_bursts": S.RAPID_PAYMENT_BURSTS_SQL,
    "user_retention_cohorts": S.USER_RETENTION_COHORTS_SQL,
    "failed_order_recovery": S.FAILED_ORDER_RECOVERY_SQL,
    "gmv_drop_drivers": S.GMV_DROP_DRIVERS_SQL,
}
ORDERED = {"report_latest_kpi", "report_top_countries", "report_fx_impact"}
DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_statement(spark, data_dir, name, dataset):
    source = os.path.join(data_dir, dataset)
    if not os.path.isdir(source):
        source = os.path.join(os.path.dirname(data_dir.rstrip("/")), dataset)
    if not os.path.isdir(source):
        pytest.skip(f"no {dataset} tables")
    df = getattr(jobs, name)(spark, source)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duck_rows(source, CASES[name])
    assert_same_rows(df.columns, rows, cols, expected, ordered=name in ORDERED)
