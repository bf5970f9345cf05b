"""Gold layer: the star schema of four dimensions and the payment fact.

Dimensions carry dense surrogate keys in natural-key order and hold the
current state only. The fact has one row per cleaned payment (more if a
dimension repeats a natural key) with the four dimension keys and the amount
converted to USD at the fixed master rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.metrics import convert_amount
from ledgerhouse.operators.joins import lookup_join
from ledgerhouse.operators.keys import add_dense_key
from ledgerhouse.sources.store import TableStore

FACT_COLUMNS = [
    "payment_key",
    "payment_id",
    "user_key",
    "merchant_key",
    "date_key",
    "currency_key",
    "order_id",
    "country_code",
    "currency",
    "amount",
    "amount_usd",
    "status",
    "payment_method",
    "created_at",
    "paid_at",
]


def dim_user(silver_users: DataFrame, store: TableStore, rows: int | None = None) -> DataFrame:
    """Users keyed 1..N in user_id order; a repeated user_id gets several keys."""
    order = ["user_id", "country_code", "vip_level", "registered_at", "is_active"]
    return add_dense_key(silver_users, order, "user_key", store, rows=rows)


def dim_merchant(silver_merchants: DataFrame, store: TableStore, rows: int | None = None) -> DataFrame:
    """Merchants keyed 1..N in merchant_id order (remaining columns break ties)."""
    return add_dense_key(silver_merchants, silver_merchants.columns, "merchant_key", store, rows=rows)


def dim_currency(silver_currencies: DataFrame, store: TableStore, rows: int | None = None) -> DataFrame:
    """Currencies keyed 1..N in code order with the fixed master rate."""
    cols = silver_currencies.select("currency_code", "currency_name", "to_usd_rate")
    return add_dense_key(cols, ["currency_code", "currency_name", "to_usd_rate"], "currency_key", store, rows=rows)


def date_key(day) -> F.Column:
    """A date as the integer yyyymmdd."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def dim_date(silver_payments: DataFrame, ts_col: str = "created_at") -> DataFrame:
    """Every day from the first to the last payment day, with calendar attributes.

    Sunday is day 0. Month and day names are full English names. No
    payments with a time give no rows.
    """
    bounds = silver_payments.agg(F.min(F.to_date(ts_col)).alias("lo"), F.max(F.to_date(ts_col)).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date_day"))
    d = F.col("date_day")
    dow = (F.dayofweek(d) - 1).cast("long")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("long").alias("quarter"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        (F.dayofmonth(d) == 1).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
    )


def fct_payments(
    silver_payments: DataFrame,
    dim_user: DataFrame,
    dim_merchant: DataFrame,
    dim_currency: DataFrame,
    store: TableStore,
    rows: int | None = None,
    dim_rows: dict[str, int | None] | None = None,
) -> DataFrame:
    """The payment fact: fact rows numbered 1..N in payment_id order (ties by user_key, merchant_key).

    `rows`, the number of cleaned payments when known, sizes the numbering
    ranges; `dim_rows` gives known dimension row counts (see ``fact_rows``).
    """
    unkeyed = fact_rows(silver_payments, dim_user, dim_merchant, dim_currency, dim_rows)
    return add_dense_key(unkeyed, ["payment_id", "user_key", "merchant_key"], "payment_key", store, rows=rows)


def fact_rows(
    silver_payments: DataFrame,
    dim_user: DataFrame,
    dim_merchant: DataFrame,
    dim_currency: DataFrame,
    dim_rows: dict[str, int | None] | None = None,
) -> DataFrame:
    """Fact rows without payment_key.

    Lookups are left joins on exact text: user_key on user_id, merchant_key
    on merchant_id, currency_key and the master rate on currency. The date
    key is the created day as yyyymmdd: the date dimension holds every day
    between the first and last payment, so every non-NULL created day is in
    it and no join is needed. Unmatched lookups keep the row with NULL keys.
    amount_usd is amount * master rate rounded half away from zero to the
    cent (NULL without a rate). `dim_rows` maps "dim_user", "dim_merchant"
    and "dim_currency" to their row counts where known, sparing the count
    job of each size check.
    """
    known = dim_rows or {}
    users = dim_user.select("user_key", F.col("user_id").alias("_user_id"))
    merchants = dim_merchant.select("merchant_key", F.col("merchant_id").alias("_merchant_id"))
    currencies = dim_currency.select("currency_key", F.col("currency_code").alias("_currency"), "to_usd_rate")
    joined = lookup_join(silver_payments, users, "user_id", "_user_id", dim_rows=known.get("dim_user"))
    joined = lookup_join(joined, merchants, "merchant_id", "_merchant_id", dim_rows=known.get("dim_merchant"))
    joined = lookup_join(joined, currencies, "currency", "_currency", dim_rows=known.get("dim_currency"))
    return joined.select(
        "payment_id",
        "user_key",
        "merchant_key",
        F.when(F.col("created_at").isNotNull(), date_key(F.to_date("created_at"))).alias("date_key"),
        "currency_key",
        "order_id",
        "country_code",
        "currency",
        "amount",
        convert_amount("amount", "to_usd_rate").alias("amount_usd"),
        "status",
        "payment_method",
        "created_at",
        "paid_at",
    )
