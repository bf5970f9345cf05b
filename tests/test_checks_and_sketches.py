"""Checks seen failing on inputs that violate them, and sketches compared with exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerhouse import jobs
from ledgerhouse.operators import checks as K
from ledgerhouse.plans import quality


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return jobs.open_warehouse(spark, os.path.join(data_dir, "sf0.01"))


def test_generic_checks_fail_on_raw_payments(wh):
    raw = wh.raw("payments")
    assert K.check_unique(raw, "payment_id").count() > 0
    assert K.check_not_null(raw, "country_code").count() > 0
    assert K.check_accepted_values(raw, "status", ["pending", "success", "failed", "refunded"]).count() > 0


def test_relationship_and_foreign_key_checks_fail_without_some_merchants(wh):
    fct = wh.fct_payments()
    partial = wh.dim_merchant().where(F.col("merchant_key") % 7 != 0)
    rel = quality.check_relationship_merchant(fct, partial)
    assert rel.count() > 0
    assert rel.where(F.col("merchant_key") % 7 != 0).count() == 0
    fk = quality.check_foreign_keys_resolve(fct, wh.dim_user(), partial, wh.dim_date(), wh.dim_currency())
    assert fk.count() >= rel.count()


def test_amount_check_fails_on_negated_amounts(wh):
    fct = wh.fct_payments()
    negated = fct.withColumn("amount", F.when(F.col("payment_key") % 97 == 0, -F.col("amount")).otherwise(F.col("amount")))
    bad = quality.check_amounts_non_negative(negated)
    expected = fct.where((F.col("payment_key") % 97 == 0) & (F.col("amount") > 0)).count()
    assert bad.count() >= expected > 0


def test_rate_drop_and_dirty_checks_fail_with_tight_limits(wh):
    assert quality.check_success_rate_range(wh.daily_payment_summary(), 0.5, 0.9).count() > 0
    assert quality.check_gmv_wow_drop(wh.daily_kpi(), -0.05).count() > 0
    assert quality.check_dirty_rate(wh.data_quality_audit(), 1).count() == 1


def test_wow_drop_threshold_is_strict_and_skips_latest_day(spark):
    rows = [("2024-01-01", -0.3), ("2024-01-02", -0.3001), ("2024-01-03", -0.9)]
    kpi = spark.createDataFrame(rows, "d string, gmv_wow_pct double").select(F.to_date("d").alias("date_day"), "gmv_wow_pct")
    assert [str(r.date_day) for r in quality.check_gmv_wow_drop(kpi).collect()] == ["2024-01-02"]


def test_dirty_rate_threshold(spark, wh):
    audit = wh.data_quality_audit()
    at = audit.withColumn("dirty_rows_pct", F.lit(5.0))
    above = audit.withColumn("dirty_rows_pct", F.lit(5.001))
    assert quality.check_dirty_rate(at).count() == 0
    assert quality.check_dirty_rate(above).count() == 1


def test_column_profile_counts_each_column_by_itself(spark):
    profile = quality.column_profile(spark.createDataFrame([("a", "b")], "x string, y string"), "t")
    assert "Expand" not in profile._jdf.queryExecution().toString()  # rows copied for every column would meet in one task's memory


def test_column_profile(spark):
    rows = [("b", None), ("b", None), ("ä\U0001f600", None), (None, None)]
    got = {r.column_name: tuple(r)[2:] for r in quality.column_profile(spark.createDataFrame(rows, "x string, y string"), "t").collect()}
    assert got == {"x": (4, 1, 2, "b", "ä\U0001f600", 2), "y": (4, 4, 0, None, None, None)}
    empty = quality.column_profile(spark.createDataFrame([], "x string"), "t").collect()
    assert [tuple(r) for r in empty] == [("t", "x", 0, 0, 0, None, None, None)]


def test_check_suite_scans_the_fact_three_times(spark, data_dir):
    wh = jobs.open_warehouse(spark, os.path.join(data_dir, "sf0.001"))
    plans = [frame._jdf.queryExecution().optimizedPlan().toString() for _, frame in quality.check_suite(wh.checked_tables())]
    scans = [line for plan in plans for line in plan.splitlines() if "Relation [payment_key#" in line]
    assert len(scans) == 3
