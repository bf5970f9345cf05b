"""Runnable jobs: each takes a SparkSession and a folder of source files and returns a DataFrame.

The source folder holds the five raw tables (payments, users, merchants,
currencies, currency_rates) as Parquet or CSV. Jobs keep their warehouse
under the cluster's shared checkpoint folder, in a subfolder named after a
fingerprint of the source files: tables already built from the same files
are reused, and changed files get a fresh warehouse.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions import metrics as M
from ledgerhouse.operators.joins import lookup_join
from ledgerhouse.plans import activity, analytics, change_points, controls, drift, fx, gmv_drivers, incremental, marts, merchant_groups, quality, reports, risk_features, silver, user_history
from ledgerhouse.plans.warehouse import Warehouse, refresh_warehouse as _refresh
from ledgerhouse.session import shared_dir
from ledgerhouse.sources import raw as raw_sources
from ledgerhouse.sources.store import TableStore


def warehouse_root(spark: SparkSession, source_dir: str, purpose: str = "warehouse") -> str:
    """The folder used for `source_dir` under the shared checkpoint folder.

    Jobs that only read reuse one warehouse per set of source files; jobs
    that rewrite tables on every run (loads and full refreshes) get their own
    folder, so they never replace files that another job is reading.
    """
    store = TableStore(spark, shared_dir(spark))
    return f"{shared_dir(spark)}/ledgerhouse/{purpose}-{raw_sources.source_fingerprint(store, source_dir)}"


def open_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The shared warehouse for `source_dir`; tables are built on first use and reused after."""
    return Warehouse(spark, source_dir, warehouse_root(spark, source_dir))


# -- loading and refresh -------------------------------------------------------------


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the five source files as raw tables; one status row per source."""
    return raw_sources.load_bronze(spark, source_dir, TableStore(spark, warehouse_root(spark, source_dir, "loads")))


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh from source files to marts and checks; row count of each of the 24 tables."""
    return _refresh(spark, source_dir, warehouse_root(spark, source_dir, "refresh"))


def refresh_warehouse_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resume a stopped refresh: tables complete for the same files are kept, the rest are built."""
    return _refresh(spark, source_dir, warehouse_root(spark, source_dir, "refresh"), resume=True)


# -- silver and gold --------------------------------------------------------------------


def silver_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw payments deduplicated to one row per payment_id, typed and repaired, with repair flags."""
    return open_warehouse(spark, source_dir).silver_payments()


def silver_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw users typed and defaulted, every delivered row kept."""
    return open_warehouse(spark, source_dir).silver_users()


def silver_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw merchants typed and defaulted, names kept as delivered."""
    return open_warehouse(spark, source_dir).silver_merchants()


def silver_currencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency master rows with tidy codes and the fixed USD rate."""
    return open_warehouse(spark, source_dir).silver_currencies()


def silver_currency_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly rate snapshots with tidy codes, typed dates and rates, every row kept."""
    return open_warehouse(spark, source_dir).silver_currency_rates()


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """User dimension: dense user_key in user_id order, current state only."""
    return open_warehouse(spark, source_dir).dim_user()


def dim_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchant dimension: dense merchant_key in merchant_id order."""
    return open_warehouse(spark, source_dir).dim_merchant()


def dim_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency dimension: dense currency_key in code order, with the fixed master rate."""
    return open_warehouse(spark, source_dir).dim_currency()


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension: every day from the first to the last payment day."""
    return open_warehouse(spark, source_dir).dim_date()


def fct_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment fact: dimension keys, original amount and USD amount at the master rate, dense payment_key."""
    return open_warehouse(spark, source_dir).fct_payments()


def dim_currency_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of the weekly rate snapshots, the lookup for as-of conversion."""
    return open_warehouse(spark, source_dir).dim_currency_rate()


def fct_payments_daily_fx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact row converted at the snapshot rate valid on its paid day (stored as a gold table)."""
    wh = open_warehouse(spark, source_dir)
    return wh.table("gold", "fct_payments_daily_fx", lambda: fx.fct_payments_daily_fx(wh.fct_payments(), wh.dim_currency_rate()))


# -- marts -----------------------------------------------------------------------------


def daily_payment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, country and currency: counts by status, success rate, GMV, refunds, net GMV."""
    return open_warehouse(spark, source_dir).daily_payment_summary()


def daily_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily KPIs with a 7-row GMV average and day-over-day and week-over-week growth."""
    return open_warehouse(spark, source_dir).daily_kpi()


def payment_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments and USD amount per cleaned status."""
    return open_warehouse(spark, source_dir).payment_funnel()


def channel_failure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure rate per payment method, to locate weak payment channels."""
    return open_warehouse(spark, source_dir).channel_failure_rate()


def gmv_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """GMV, refunds and net GMV per payment country, unknown country 'ZZ' included."""
    return open_warehouse(spark, source_dir).gmv_by_country()


def refund_rate_by_merchant_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refund count, rate and amount per merchant category."""
    return open_warehouse(spark, source_dir).refund_rate_by_merchant_category()


def vip_gmv_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paying users, payments, GMV and GMV per user per customer tier."""
    return open_warehouse(spark, source_dir).vip_gmv_summary()


def currency_rate_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Success GMV under the fixed master rate and under the daily snapshot rate."""
    return open_warehouse(spark, source_dir).currency_rate_impact()


def data_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row audit of what cleaning removed and repaired, with duplicate and dirty-row rates."""
    return open_warehouse(spark, source_dir).data_quality_audit()


def average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Success GMV divided by successful payments, per payment country."""
    return marts.average_order_value(open_warehouse(spark, source_dir).fct_payments())


def daily_country_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Success GMV per day and country, rolled up from the stored daily summary mart."""
    return marts.daily_country_gmv(open_warehouse(spark, source_dir).daily_payment_summary())


def gmv_by_country_and_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, paying users, GMV and net GMV per payment country and customer tier."""
    wh = open_warehouse(spark, source_dir)
    return marts.gmv_by_country_and_tier(wh.fct_payments(), wh.dim_user())


def top_merchants_by_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 merchants with the highest success GMV, with refunds and net GMV."""
    wh = open_warehouse(spark, source_dir)
    return marts.top_merchants_by_gmv(wh.fct_payments(), wh.dim_merchant())


def monthly_gmv_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly payments, GMV, refunds and refund rate per merchant category."""
    wh = open_warehouse(spark, source_dir)
    return marts.monthly_gmv_by_category(wh.fct_payments(), wh.dim_date(), wh.dim_merchant())


def daily_kpi_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily KPIs over every calendar day, empty days filled, so lags count days."""
    wh = open_warehouse(spark, source_dir)
    return marts.daily_kpi_calendar(wh.fct_payments(), wh.dim_date())


def currency_rate_impact_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per currency: GMV at the fixed and daily rates and their relative difference."""
    wh = open_warehouse(spark, source_dir)
    return fx.currency_rate_impact_by_currency(wh.silver_payments(), wh.silver_currencies(), wh.dim_currency_rate())


def payments_without_daily_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Success payments the daily-rate method cannot convert, with the reason."""
    wh = open_warehouse(spark, source_dir)
    return fx.payments_without_daily_rate(wh.silver_payments(), wh.dim_currency_rate())


# -- straight from the raw tables --------------------------------------------------------


def daily_country_gmv_from_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily success GMV per country at the fixed rate, from the source tables alone (no stored layer).

    The same answer as rolling up the daily summary mart, computed in one
    plan: payments are deduplicated and cleaned, each payment is weighted by
    how many user and merchant rows share its ids (the fact repeats a
    payment once per matching dimension row), converted at the master rate
    and summed. Dimension rows are reduced to (id, rows) before the join, so
    the join input is one row per id.
    """
    raw = raw_sources.read_raw_tables(spark, source_dir)
    pays = silver.silver_payments(raw["payments"]).select("payment_id", "user_id", "merchant_id", "country_code", "currency", "amount", "status", "created_at")
    user_rows = raw["users"].groupBy(F.col("user_id").alias("_uid")).agg(F.count(F.lit(1)).alias("_users"))
    merchant_rows = raw["merchants"].groupBy(F.col("merchant_id").alias("_mid")).agg(F.count(F.lit(1)).alias("_merchants"))
    rates = silver.silver_currencies(raw["currencies"]).select(F.col("currency_code").alias("_code"), F.col("to_usd_rate").alias("_rate"))
    j = lookup_join(pays, user_rows, "user_id", "_uid")
    j = lookup_join(j, merchant_rows, "merchant_id", "_mid")
    j = lookup_join(j, rates, "currency", "_code")
    weight = F.coalesce(F.col("_users"), F.lit(1)) * F.coalesce(F.col("_merchants"), F.lit(1))
    usd = M.convert_amount("amount", "_rate")
    contribution = F.when(F.col("status") == M.SUCCESS, usd * weight).otherwise(F.lit(0))
    return j.groupBy(F.to_date("created_at").alias("date_day"), "country_code").agg(
        M.money_sum(F.sum(contribution)).alias("gmv_usd")
    )


def daily_country_gmv_raw_daily_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily success GMV per country with each payment at the snapshot rate of its created day, from the source tables."""
    raw = raw_sources.read_raw_tables(spark, source_dir)
    intervals = fx.dim_currency_rate(silver.silver_currency_rates(raw["currency_rates"]))
    return fx.daily_country_gmv_at_daily_rate(silver.silver_payments(raw["payments"]), intervals)


# -- checks and audits -----------------------------------------------------------------------


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 52 warehouse checks with their failure counts (stored with the warehouse)."""
    return open_warehouse(spark, source_dir).quality_report()


def check_unique_payment_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw payment_ids delivered more than once, with their counts."""
    return quality.check_unique_payment_ids(open_warehouse(spark, source_dir).raw("payments"))


def check_accepted_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw status texts outside the four legal values, with row counts."""
    return quality.check_accepted_status(open_warehouse(spark, source_dir).raw("payments"))


def check_not_null_amount_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows without a USD amount."""
    return quality.check_not_null_amount_usd(open_warehouse(spark, source_dir).fct_payments())


def check_foreign_keys_resolve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose user, merchant, date or currency key is NULL or unresolved."""
    wh = open_warehouse(spark, source_dir)
    return quality.check_foreign_keys_resolve(wh.fct_payments(), wh.dim_user(), wh.dim_merchant(), wh.dim_date(), wh.dim_currency())


def check_amounts_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with a negative original or USD amount."""
    return quality.check_amounts_non_negative(open_warehouse(spark, source_dir).fct_payments())


def check_success_rate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily summary rows whose success rate lies outside [0, 1]."""
    return quality.check_success_rate_range(open_warehouse(spark, source_dir).daily_payment_summary())


def check_gmv_wow_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days before the latest whose GMV fell more than 30% week over week."""
    return quality.check_gmv_wow_drop(open_warehouse(spark, source_dir).daily_kpi())


def check_dirty_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit row when the dirty-row percentage is above 5."""
    return quality.check_dirty_rate(open_warehouse(spark, source_dir).data_quality_audit())


def silver_repair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many silver payments carry each repair flag."""
    return quality.silver_repair_counts(open_warehouse(spark, source_dir).silver_payments())


def status_normalization_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw status text with its mapped status and payment count."""
    return quality.status_normalization_breakdown(open_warehouse(spark, source_dir).silver_payments())


def orphan_payment_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned payments whose user, merchant or currency matches no cleaned lookup row."""
    wh = open_warehouse(spark, source_dir)
    return quality.orphan_payment_keys(wh.silver_payments(), wh.silver_users(), wh.silver_merchants(), wh.silver_currencies())


def duplicate_payment_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment_id delivered more than once: copies, versions and disagreeing columns."""
    return quality.duplicate_payment_conflicts(open_warehouse(spark, source_dir).raw("payments"))


def payment_type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of raw payment values that cannot be typed, one row per failed rule (stored)."""
    wh = open_warehouse(spark, source_dir)
    return wh.table(
        "quarantine",
        "payment_type_violations",
        lambda: quality.payment_type_violations(wh.raw("payments"), wh.silver_currencies()),
    )


# -- reports -------------------------------------------------------------------------------


def report_layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the raw payments and the fact, to show what cleaning kept."""
    wh = open_warehouse(spark, source_dir)
    return reports.report_layer_counts(wh.raw("payments"), wh.fct_payments())


def report_latest_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three newest days of the KPI mart."""
    return reports.report_latest_kpi(open_warehouse(spark, source_dir).daily_kpi())


def report_channel_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment methods with volume and failure rate, worst first."""
    return reports.report_channel_failures(open_warehouse(spark, source_dir).channel_failure_rate())


def report_top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five countries with the greatest net GMV."""
    return reports.report_top_countries(open_warehouse(spark, source_dir).gmv_by_country())


def report_audit_headline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows, duplicates removed and dirty-row percentage from the audit."""
    return reports.report_audit_headline(open_warehouse(spark, source_dir).data_quality_audit())


def report_fx_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Success GMV per FX rate strategy."""
    return reports.report_fx_impact(open_warehouse(spark, source_dir).currency_rate_impact())


# -- approximate and predictive ---------------------------------------------------------------


def approx_distinct_users_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct paying users per day (HyperLogLog++)."""
    wh = open_warehouse(spark, source_dir)
    return analytics.approx_distinct_users_daily(wh.fct_payments(), wh.dim_user())


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 95th percentile of success amounts per currency."""
    return analytics.approx_amount_quantiles(open_warehouse(spark, source_dir).silver_payments())


def approx_top_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heavy-hitter merchants by payment count from a one-pass per-task summary."""
    wh = open_warehouse(spark, source_dir)
    return analytics.approx_top_merchants(wh.fct_payments(), wh.dim_merchant())


def payment_failure_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on payments outside the held-out split, store the fitted model, score the held-out payments."""
    wh = open_warehouse(spark, source_dir)
    rows = analytics.failure_features(wh.fct_payments(), wh.dim_user(), wh.dim_merchant())
    rows = wh.store.stage(rows, "failure-features")
    train = rows.where(~analytics.is_held_out())
    held_out = rows.where(analytics.is_held_out())
    model = analytics.fit_failure_model(train)
    model.write().overwrite().save(f"{wh.store.root}/models/payment_failure_model")
    return analytics.score_failures(model, held_out)


def user_churn_model(spark: SparkSession, source_dir: str, cutoff: str = "2026-08-01 00:00:00") -> DataFrame:
    """Train on users outside the held-out split, store the fitted model, score the held-out users."""
    wh = open_warehouse(spark, source_dir)
    users = wh.store.stage(analytics.churn_features(wh.silver_payments(), wh.silver_users(), cutoff), "churn-features")
    model = analytics.fit_churn_model(users.where(~analytics.is_held_out("user_id")))
    model.write().overwrite().save(f"{wh.store.root}/models/user_churn_model")
    return analytics.score_churn(model, users.where(analytics.is_held_out("user_id")))


def daily_gmv_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Success GMV forecast for the next seven days from the KPI history."""
    return analytics.daily_gmv_forecast(open_warehouse(spark, source_dir).daily_kpi())


# -- partitioned storage ------------------------------------------------------------------------


def fact_month_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the fact partitioned by created month, replacing only months that changed, and report each partition."""
    wh = open_warehouse(spark, source_dir)
    stored = incremental.refresh_fact_by_month(wh.store, wh.fct_payments())
    return incremental.month_partition_report(stored)


def merchant_daily_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per merchant, settlement day and currency: success amounts minus refunds."""
    wh = open_warehouse(spark, source_dir)
    return marts.merchant_daily_settlement(wh.fct_payments(), wh.dim_merchant())


def user_payment_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: first and last payment day, totals and the last 30 days' activity."""
    wh = open_warehouse(spark, source_dir)
    return marts.user_payment_recency(wh.fct_payments(), wh.dim_user())


def gmv_anomaly_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose success GMV leaves the band of the same weekday over the previous four weeks."""
    wh = open_warehouse(spark, source_dir)
    return analytics.gmv_anomaly_days(marts.daily_kpi_calendar(wh.fct_payments(), wh.dim_date()))


# -- payment controls ---------------------------------------------------------------------------


def refund_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every refund with the sale it reverses, and refunds that have none or exceed it."""
    links = spark.read.parquet(f"{source_dir}/refund_links.parquet")
    return controls.refund_matching(open_warehouse(spark, source_dir).silver_payments(), links)


def double_charged_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders charged successfully more than once, with the excess and what was refunded."""
    wh = open_warehouse(spark, source_dir)
    return controls.double_charged_orders(wh.silver_payments(), wh.silver_currencies())


def rapid_payment_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who make several payments in quick succession."""
    return controls.rapid_payment_bursts(open_warehouse(spark, source_dir).silver_payments())


def failed_order_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose first payment failed: how many were paid after all, how fast, and what the others cost."""
    wh = open_warehouse(spark, source_dir)
    return controls.failed_order_recovery(wh.silver_payments(), wh.silver_currencies())


def gmv_drop_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each country, currency, payment method, category and merchant adds to every week-over-week GMV alert."""
    wh = open_warehouse(spark, source_dir)
    kpi = wh.daily_kpi()
    return gmv_drivers.gmv_drop_drivers(wh.fct_payments(), wh.dim_merchant(), kpi, quality.check_gmv_wow_drop(kpi))


def duplicate_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants of one country that are registered under nearly the same name, in groups for review."""
    wh = open_warehouse(spark, source_dir)
    return merchant_groups.duplicate_merchants(wh.silver_merchants(), wh.store)


def user_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly retention of users by the week of their first success payment."""
    return marts.user_retention_cohorts(open_warehouse(spark, source_dir).silver_payments())


def delivery_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the delivered source files as raw tables and profile every column of them."""
    store = TableStore(spark, warehouse_root(spark, source_dir, "delivery"))
    raw_sources.load_bronze(spark, source_dir, store)
    profiles = [quality.column_profile(store.read("raw", f"raw_{name}"), name) for name in raw_sources.SOURCES]
    return reduce(DataFrame.unionByName, profiles)


# -- customers over time ------------------------------------------------------------------


def user_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country and tier of every user as dated versions, from the recorded profile states."""
    states = user_history.user_states(spark.read.parquet(f"{source_dir}/users_history.parquet"))
    return user_history.user_versions(states, open_warehouse(spark, source_dir).silver_users())


def vip_gmv_at_payment_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """GMV by the tier that each customer had when paying, so that later changes don't rewrite past figures."""
    wh = open_warehouse(spark, source_dir)
    states = user_history.user_states(spark.read.parquet(f"{source_dir}/users_history.parquet"))
    return user_history.vip_gmv_at_payment_time(wh.silver_payments(), states, wh.silver_currencies())


def active_users_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users for every day, from stored daily summaries."""
    wh = open_warehouse(spark, source_dir)
    sketches = wh.table("mart", "daily_user_sketches", lambda: activity.daily_user_sketches(wh.silver_payments()))
    return activity.active_users_rolling(sketches, wh.dim_date())


# -- deliveries -------------------------------------------------------------------------------


def delivery_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each week's payments are distributed differently from those of the week before."""
    wh = open_warehouse(spark, source_dir)
    weeks = wh.silver_payments().withColumn("delivery", F.to_date(F.date_trunc("week", "created_at"))).where("delivery is not null")
    store = TableStore(spark, f"{warehouse_root(spark, source_dir, 'profiles')}-{uuid.uuid4().hex}")
    return drift.drift_report(drift.record_deliveries(store, weeks, wh.silver_currencies()))


def gmv_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a country's daily GMV moved to a lasting new level, with the mean of each level."""
    wh = open_warehouse(spark, source_dir)
    return change_points.gmv_change_points(wh.silver_payments(), wh.silver_currencies(), wh.dim_date())


def payment_history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known about each payment's user and merchant just before it, stored as a feature table."""
    wh = open_warehouse(spark, source_dir)
    return wh.table("gold", "payment_history_features", lambda: risk_features.payment_history_features(wh.silver_payments()))
