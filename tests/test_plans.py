"""Physical plans: no Python in the core jobs, filters and columns pushed into scans, no data-sized single partition."""

import os

import pytest

from ledgerhouse import jobs
from ledgerhouse.plans import controls, fx, marts, quality, silver, star
from ledgerhouse.sources.raw import read_raw_tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return jobs.open_warehouse(spark, os.path.join(data_dir, "sf0.001"))


def test_core_jobs_run_without_python_workers(wh):
    frames = [
        silver.silver_payments(wh.raw("payments")),
        star.fact_rows(wh.silver_payments(), wh.dim_user(), wh.dim_merchant(), wh.dim_currency()),
        marts.daily_payment_summary(wh.fct_payments()),
        marts.daily_kpi(wh.fct_payments()),
        marts.vip_gmv_summary(wh.fct_payments(), wh.dim_user()),
        fx.currency_rate_impact(wh.silver_payments(), wh.silver_currencies(), wh.dim_currency_rate()),
        quality.data_quality_audit(wh.raw("payments"), wh.silver_payments()),
    ]
    for df in frames:
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_filters_and_columns_reach_the_scan(wh):
    df = marts.average_order_value(wh.fct_payments())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,success)]" in plan
    assert "ReadSchema: struct<country_code:string,amount_usd:decimal(18,2),status:string>" in plan


def test_fact_lookups_are_hash_joins_and_no_single_partition(wh):
    plan = plan_of(star.fact_rows(wh.silver_payments(), wh.dim_user(), wh.dim_merchant(), wh.dim_currency()))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SinglePartition" not in plan
    assert "NestedLoopJoin" not in plan


def test_marts_pre_aggregate_before_dimension_join(wh):
    plan = plan_of(marts.refund_rate_by_merchant_category(wh.fct_payments(), wh.dim_merchant()))
    join_at = plan.index("BroadcastHashJoin")
    assert "HashAggregate" in plan[join_at:], "the fact side is aggregated per merchant before the join"


def test_daily_rate_lookup_has_no_range_join(spark, data_dir):
    raw = read_raw_tables(spark, os.path.join(data_dir, "sf0.001"))
    rates = fx.dim_currency_rate(silver.silver_currency_rates(raw["currency_rates"]))
    df = fx.daily_country_gmv_at_daily_rate(silver.silver_payments(raw["payments"]), rates)
    plan = plan_of(df)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_single_payments_are_left_out_before_bursts_are_counted(spark):
    rows = [("a", "2024-01-01 10:00"), ("a", "2024-01-01 10:00"), ("a", "2024-01-01 10:30"), ("a", "2024-01-01 11:01"), ("b", "2024-01-01 10:00")]
    payments = spark.createDataFrame(rows, "user_id string, at string").selectExpr("user_id", "cast(at as timestamp_ntz) created_at", "'failed' status", "at merchant_id")
    bursts = controls.rapid_payment_bursts(payments)
    assert [tuple(r)[3:] for r in bursts.collect()] == [(3, 3, 2)]
    assert sorted(r.payments for r in controls.rapid_payment_bursts(payments, min_payments=1).collect()) == [1, 1, 3]
    lines = bursts._jdf.queryExecution().optimizedPlan().toString().splitlines()
    windows = [i for i, line in enumerate(lines) if "Window [" in line]
    assert any("Filter" in line for line in lines[windows[0] : windows[-1]])
