"""Read-only reports over the stored marts: the figures an analyst looks at after a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_layer_counts(raw_payments: DataFrame, fct: DataFrame) -> DataFrame:
    """Labelled row counts of the raw payments table and the payment fact."""
    raw = raw_payments.agg(F.count(F.lit(1)).alias("c")).select(F.lit("bronze.raw_payments").alias("t"), "c")
    fact = fct.agg(F.count(F.lit(1)).alias("c")).select(F.lit("gold.fct_payments").alias("t"), "c")
    return raw.unionByName(fact)


def report_latest_kpi(kpi: DataFrame, n: int = 3) -> DataFrame:
    """The n newest days of the KPI mart (a NULL day counts as newest), newest first."""
    return (
        kpi.orderBy(F.col("date_day").desc_nulls_first())
        .limit(n)
        .select("date_day", "gmv_usd", "success_rate", "gmv_wow_pct")
    )


def report_channel_failures(channels: DataFrame) -> DataFrame:
    """Payment methods with volume and failure rate, worst first."""
    return channels.select("payment_method", "total_payments", "failure_rate").orderBy(F.col("failure_rate").desc_nulls_last())


def report_top_countries(countries: DataFrame, n: int = 5) -> DataFrame:
    """The n countries with the greatest net GMV (NULLs last, ties by country code)."""
    return (
        countries.orderBy(F.col("net_gmv_usd").desc_nulls_last(), F.col("country_code").asc_nulls_last())
        .limit(n)
        .select("country_code", "gmv_usd", "net_gmv_usd")
    )


def report_audit_headline(audit: DataFrame) -> DataFrame:
    """Raw rows, duplicates removed and dirty-row percentage from the audit."""
    return audit.select("bronze_rows", "duplicate_rows_removed", "dirty_rows_pct")


def report_fx_impact(impact: DataFrame) -> DataFrame:
    """Success GMV per FX rate strategy, ordered by strategy name."""
    return impact.select("rate_strategy", "gmv_usd").orderBy("rate_strategy")
