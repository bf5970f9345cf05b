"""Foreign-exchange views: snapshot intervals, daily-rate conversion and fixed-versus-daily impact.

The master table gives one fixed USD rate per currency; weekly snapshots give
the rate valid from each snapshot date until the next. Converting at the
snapshot valid on the payment day is an as-of lookup (see
``ledgerhouse.operators.asof``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions import metrics as M
from ledgerhouse.functions.metrics import SUCCESS
from ledgerhouse.operators.asof import asof_lookup, snapshot_intervals
from ledgerhouse.operators.joins import lookup_join


def dim_currency_rate(silver_currency_rates: DataFrame) -> DataFrame:
    """Validity intervals [rate_date, next_rate_date) of each currency's snapshots.

    One row per (currency_code, rate_date); several snapshots on one date
    resolve to their greatest non-NULL rate.
    """
    return snapshot_intervals(silver_currency_rates, "currency_code", "rate_date", "to_usd_rate").select(
        "currency_code", "rate_date", "to_usd_rate", "next_rate_date"
    )


def with_daily_rate(df: DataFrame, rates: DataFrame, day: F.Column, currency: str = "currency") -> DataFrame:
    """Add rate_date and daily_rate: the snapshot of the row's currency valid on `day`."""
    out = asof_lookup(df, rates, currency, day, "currency_code", "rate_date", "to_usd_rate", prefix="_fx_")
    return out.withColumnRenamed("_fx_rate_date", "rate_date").withColumnRenamed("_fx_to_usd_rate", "daily_rate")


def fct_payments_daily_fx(fct: DataFrame, rates: DataFrame) -> DataFrame:
    """Each fact row converted at the snapshot rate valid on the day of paid_at.

    A NULL paid_at, a day before the currency's first snapshot, an unknown
    currency or a NULL snapshot rate leave the rate or amount NULL; the row
    is kept and never multiplied.
    """
    base = fct.select("payment_key", "payment_id", "currency", "amount", "paid_at")
    return with_daily_rate(base, rates, F.to_date("paid_at")).select(
        "payment_key",
        "payment_id",
        "currency",
        "amount",
        "paid_at",
        "rate_date",
        "daily_rate",
        M.convert_amount("amount", "daily_rate").alias("amount_usd_daily"),
    )


def _success(silver_payments: DataFrame) -> DataFrame:
    return silver_payments.where(F.col("status") == SUCCESS).select("payment_id", "currency", "amount", "paid_at")


def currency_rate_impact(
    silver_payments: DataFrame, silver_currencies: DataFrame, rates: DataFrame
) -> DataFrame:
    """Success GMV in USD under the fixed master rate and under the daily snapshot rate.

    'fixed_latest' keeps only payments whose currency has a master row;
    'daily_rate' keeps every success payment, converting at the snapshot of
    the paid day (those without one are counted but add nothing). Each total
    is exact until one final rounding. No success payments give no rows.
    """
    success = _success(silver_payments)
    master = silver_currencies.select(F.col("currency_code").alias("_code"), F.col("to_usd_rate").alias("_rate"))
    fixed = (
        lookup_join(success, master, "currency", "_code", how="inner")
        .groupBy(F.lit("fixed_latest").alias("rate_strategy"))
        .agg(M.money_sum(F.sum(F.col("amount") * F.col("_rate"))).alias("gmv_usd"), F.count(F.lit(1)).alias("success_payments"))
    )
    daily = (
        with_daily_rate(success, rates, F.to_date("paid_at"))
        .groupBy(F.lit("daily_rate").alias("rate_strategy"))
        .agg(M.money_sum(F.sum(F.col("amount") * F.col("daily_rate"))).alias("gmv_usd"), F.count(F.lit(1)).alias("success_payments"))
    )
    return fixed.unionByName(daily)


def currency_rate_impact_by_currency(
    silver_payments: DataFrame, silver_currencies: DataFrame, rates: DataFrame
) -> DataFrame:
    """Per currency: success payments, local amount, GMV at the fixed and daily rates, and their relative difference."""
    success = _success(silver_payments)
    master = silver_currencies.select(F.col("currency_code").alias("_code"), F.col("to_usd_rate").alias("_rate"))
    with_fixed = lookup_join(success, master, "currency", "_code")
    with_both = with_daily_rate(with_fixed, rates, F.to_date("paid_at"))
    return (
        with_both.groupBy("currency")
        .agg(
            F.count(F.lit(1)).alias("success_payments"),
            M.money_sum(F.sum("amount")).alias("amount_local"),
            M.money_sum(F.sum(F.col("amount") * F.col("_rate"))).alias("gmv_fixed"),
            M.money_sum(F.sum(F.col("amount") * F.col("daily_rate"))).alias("gmv_daily"),
        )
        .withColumn("diff_pct", M.growth("gmv_daily", "gmv_fixed"))
    )


def payments_without_daily_rate(silver_payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Success payments the daily-rate method cannot convert, with the first reason that applies."""
    success = _success(silver_payments)
    firsts = rates.groupBy(F.col("currency_code").alias("_first_code")).agg(F.min("rate_date").alias("_first_date"))
    looked = with_daily_rate(success, rates, F.to_date("paid_at"))
    looked = lookup_join(looked, firsts, "currency", "_first_code")
    paid_day = F.to_date("paid_at")
    reason = (
        F.when(F.col("paid_at").isNull(), F.lit("no_paid_at"))
        .when(F.col("_first_date").isNull(), F.lit("unknown_currency"))
        .when(paid_day < F.col("_first_date"), F.lit("before_first_snapshot"))
        .when(F.col("daily_rate").isNull(), F.lit("null_rate"))
    )
    return looked.select("payment_id", "currency", paid_day.alias("paid_day"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def daily_country_gmv_at_daily_rate(silver_payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Success GMV per created day and country, each payment at the snapshot rate of its created day."""
    success = silver_payments.where(F.col("status") == SUCCESS).select("country_code", "currency", "amount", "created_at")
    day = F.to_date("created_at")
    converted = with_daily_rate(success.withColumn("date_day", day), rates, F.col("date_day"))
    return converted.groupBy("date_day", "country_code").agg(
        F.count(F.lit(1)).alias("payments"),
        M.money_sum(F.sum(M.convert_amount("amount", "daily_rate"))).alias("gmv_usd"),
    )
