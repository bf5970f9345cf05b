"""Business marts over the payment fact.

Every mart is one grouped aggregation whose partial (map-side) phase
collapses each task's rows to one row per group before the shuffle, so a
group holding a third of all payments costs no more shuffle than any other.
Where a mart needs a dimension attribute, the fact is first pre-aggregated
per dimension key and only those partial rows are joined, so the join input
is bounded by the dimension's size rather than the fact's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions import metrics as M
from ledgerhouse.functions.metrics import FAILED, REFUNDED, SUCCESS
from ledgerhouse.operators.joins import lookup_join


def _status_counts() -> list:
    return [
        F.count(F.lit(1)).alias("total_payments"),
        M.count_status(SUCCESS).alias("success_payments"),
        M.count_status(FAILED).alias("failed_payments"),
        M.count_status(REFUNDED).alias("refund_payments"),
    ]


def daily_payment_summary(fct: DataFrame) -> DataFrame:
    """Per created day, payment country and currency: counts by status, success rate, GMV, refunds, net GMV."""
    return (
        fct.groupBy(F.to_date("created_at").alias("date_day"), "country_code", "currency")
        .agg(*_status_counts(), M.gmv().alias("gmv_usd"), M.refund_amount().alias("refund_amount_usd"))
        .select(
            "date_day",
            "country_code",
            "currency",
            "total_payments",
            "success_payments",
            "failed_payments",
            "refund_payments",
            M.ratio("success_payments", "total_payments").alias("success_rate"),
            "gmv_usd",
            "refund_amount_usd",
            (F.col("gmv_usd") - F.col("refund_amount_usd")).cast(M.MONEY_SUM).alias("net_gmv_usd"),
        )
    )


def _kpi_columns(daily: DataFrame, order_col: str) -> DataFrame:
    """Rolling average and growth columns over a daily series ordered by `order_col`."""
    w = Window.orderBy(F.col(order_col).asc_nulls_last())
    prev_day = F.lag("gmv_usd", 1).over(w)
    prev_week = F.lag("gmv_usd", 7).over(w)
    week_sum = F.sum("gmv_usd").over(w.rowsBetween(-6, 0))
    return daily.select(
        "date_day",
        "total_payments",
        "success_payments",
        "failed_payments",
        "refund_payments",
        "gmv_usd",
        M.ratio("success_payments", "total_payments").alias("success_rate"),
        M.round_half_away(week_sum.cast("double") / F.lit(7.0), 2).alias("gmv_7d_avg"),
        prev_day.alias("gmv_prev_day"),
        M.growth("gmv_usd", prev_day).alias("gmv_dod_pct"),
        prev_week.alias("gmv_prev_week"),
        M.growth("gmv_usd", prev_week).alias("gmv_wow_pct"),
    )


def daily_totals(fct: DataFrame, *more: Column) -> DataFrame:
    """Per created day (NULL day included): status counts, GMV and `more` aggregates."""
    return fct.groupBy(F.to_date("created_at").alias("date_day")).agg(*_status_counts(), M.gmv().alias("gmv_usd"), *more)


def daily_kpi(fct: DataFrame) -> DataFrame:
    """Daily KPIs with a 7-row GMV average and day-over-day / week-over-week growth.

    The series has one row per day present (a NULL day sorts last); lags and
    the average count rows, not calendar days, and the average always
    divides by 7. The fact is reduced to days first, so the ordered window
    sees one small row per day.
    """
    return _kpi_columns(daily_totals(fct), "date_day")


def daily_kpi_from_totals(totals: DataFrame) -> DataFrame:
    """KPI columns over stored per-day totals (date_day, counts, gmv_usd)."""
    return _kpi_columns(totals, "date_day")


def daily_kpi_calendar(fct: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily KPIs over every calendar day of the date dimension, empty days filled with zeros.

    Lags and the 7-day average count calendar days because every day is
    present; fact rows without a created day are left out.
    """
    totals = daily_totals(fct.where(F.col("created_at").isNotNull()))
    days = dim_date.select("date_day")
    filled = days.join(totals, "date_day", "left").select(
        "date_day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ("total_payments", "success_payments", "failed_payments", "refund_payments")],
        # a day with payments but no convertible success keeps its NULL, as in daily_kpi
        F.when(F.col("total_payments").isNull(), F.lit(0)).otherwise(F.col("gmv_usd")).cast(M.MONEY_SUM).alias("gmv_usd"),
    )
    return _kpi_columns(filled, "date_day")


def payment_funnel(fct: DataFrame) -> DataFrame:
    """Payments and USD amount per cleaned status."""
    return fct.groupBy("status").agg(
        F.count(F.lit(1)).alias("payments"), M.money_sum(F.sum("amount_usd")).alias("amount_usd")
    )


def channel_failure_rate(fct: DataFrame) -> DataFrame:
    """Total payments, failures and failure rate per payment method."""
    return (
        fct.groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("total_payments"), M.count_status(FAILED).alias("failed_payments"))
        .withColumn("failure_rate", M.ratio("failed_payments", "total_payments"))
    )


def _money_columns() -> list:
    return [M.gmv().alias("gmv_usd"), M.refund_amount().alias("refund_amount_usd")]


def _net() -> F.Column:
    return (F.col("gmv_usd") - F.col("refund_amount_usd")).cast(M.MONEY_SUM).alias("net_gmv_usd")


def gmv_by_country(fct: DataFrame) -> DataFrame:
    """Payments (all statuses), GMV, refunds and net GMV per payment country."""
    return fct.groupBy("country_code").agg(F.count(F.lit(1)).alias("payments"), *_money_columns()).select(
        "country_code", "payments", "gmv_usd", "refund_amount_usd", _net()
    )


def _per_key_partials(fct: DataFrame, key: str) -> DataFrame:
    """Partial sums per dimension key: payments, status counts and unrounded money sums."""
    return fct.groupBy(key).agg(
        F.count(F.lit(1)).alias("payments"),
        M.count_status(SUCCESS).alias("success_payments"),
        M.count_status(REFUNDED).alias("refund_payments"),
        M.sum_amount_if(SUCCESS).alias("gmv_raw"),
        M.sum_amount_if(REFUNDED).alias("refund_raw"),
    )


def refund_rate_by_merchant_category(fct: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    """Refunds, successes, refund rate and refund amount per merchant category (NULL for no merchant)."""
    partial = _per_key_partials(fct, "merchant_key")
    joined = lookup_join(partial, dim_merchant.select(F.col("merchant_key").alias("_mk"), "category"), "merchant_key", "_mk")
    return (
        joined.groupBy("category")
        .agg(
            F.sum("refund_payments").alias("refund_payments"),
            F.sum("success_payments").alias("success_payments"),
            M.money_sum(F.sum("refund_raw")).alias("refund_amount_usd"),
        )
        .select(
            "category",
            "refund_payments",
            "success_payments",
            M.ratio("refund_payments", "success_payments").alias("refund_rate"),
            "refund_amount_usd",
        )
    )


def _user_partials(fct: DataFrame, dim_user: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    partial = fct.groupBy("user_key", *extra_keys).agg(
        F.count(F.lit(1)).alias("payments"),
        M.sum_amount_if(SUCCESS).alias("gmv_raw"),
        M.sum_amount_if(REFUNDED).alias("refund_raw"),
    )
    users = dim_user.select(F.col("user_key").alias("_uk"), "user_id", "vip_level")
    return lookup_join(partial, users, "user_key", "_uk")


def vip_gmv_summary(fct: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Paying users (any status), payments, success GMV and GMV per user per VIP level.

    Payments without a user form a NULL level with 0 users.
    """
    joined = _user_partials(fct, dim_user)
    return (
        joined.groupBy("vip_level")
        .agg(
            F.countDistinct("user_id").alias("paying_users"),
            F.sum("payments").alias("payments"),
            F.sum("gmv_raw").alias("gmv_raw"),
        )
        .select(
            "vip_level",
            "paying_users",
            "payments",
            M.money_sum(F.col("gmv_raw")).alias("gmv_usd"),
            M.ratio("gmv_raw", "paying_users", 2).alias("gmv_per_user"),
        )
    )


def gmv_by_country_and_tier(fct: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Payments, paying users, GMV, refunds and net GMV per payment country and VIP level."""
    joined = _user_partials(fct, dim_user, ("country_code",))
    return (
        joined.groupBy("country_code", "vip_level")
        .agg(
            F.sum("payments").alias("payments"),
            F.countDistinct("user_id").alias("paying_users"),
            M.money_sum(F.sum("gmv_raw")).alias("gmv_usd"),
            M.money_sum(F.sum("refund_raw")).alias("refund_amount_usd"),
        )
        .select("country_code", "vip_level", "payments", "paying_users", "gmv_usd", "refund_amount_usd", _net())
    )


def average_order_value(fct: DataFrame, by: tuple[str, ...] = ("country_code",)) -> DataFrame:
    """Success GMV divided by the number of successful payments, per group."""
    return (
        fct.where(F.col("status") == SUCCESS)
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("success_payments"), M.money_sum(F.sum("amount_usd")).alias("gmv_usd"))
        .withColumn("avg_order_value", M.ratio("gmv_usd", "success_payments", 2))
    )


def daily_country_gmv(summary: DataFrame) -> DataFrame:
    """Success GMV per day and country, rolled up over currencies from the daily summary mart."""
    return summary.groupBy("date_day", "country_code").agg(M.money_sum(F.sum("gmv_usd")).alias("gmv_usd"))


def top_merchants_by_gmv(fct: DataFrame, dim_merchant: DataFrame, n: int = 20) -> DataFrame:
    """The n merchants with the greatest success GMV, with refunds and net GMV.

    The fact is reduced per merchant_key first (partial aggregation absorbs
    a merchant holding a large share of payments); only those rows meet the
    merchant dimension.
    """
    partial = _per_key_partials(fct.where(F.col("merchant_key").isNotNull()), "merchant_key")
    merchants = dim_merchant.select(F.col("merchant_key").alias("_mk"), "merchant_id", "merchant_name", "category")
    joined = lookup_join(partial, merchants, "merchant_key", "_mk", how="inner")
    per_merchant = joined.groupBy("merchant_id", "merchant_name", "category").agg(
        F.sum("payments").alias("payments"),
        M.money_sum(F.sum("gmv_raw")).alias("gmv_usd"),
        M.money_sum(F.sum("refund_raw")).alias("refund_amount_usd"),
    )
    return (
        per_merchant.select("merchant_id", "merchant_name", "category", "payments", "gmv_usd", "refund_amount_usd", _net())
        .orderBy(F.col("gmv_usd").desc_nulls_last(), F.col("merchant_id").asc())
        .limit(n)
    )


def monthly_gmv_by_category(fct: DataFrame, dim_date: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    """Monthly payments, GMV, refunds and refund rate per merchant category, months from the date dimension."""
    partial = fct.where(F.col("date_key").isNotNull()).groupBy("date_key", "merchant_key").agg(
        F.count(F.lit(1)).alias("payments"),
        M.count_status(SUCCESS).alias("success_payments"),
        M.count_status(REFUNDED).alias("refund_payments"),
        M.sum_amount_if(SUCCESS).alias("gmv_raw"),
        M.sum_amount_if(REFUNDED).alias("refund_raw"),
    )
    dates = dim_date.select(F.col("date_key").alias("_dk"), "year", "month")
    with_month = lookup_join(partial, dates, "date_key", "_dk", how="inner")
    merchants = dim_merchant.select(F.col("merchant_key").alias("_mk"), "category")
    joined = lookup_join(with_month, merchants, "merchant_key", "_mk")
    return (
        joined.groupBy("year", "month", "category")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("success_payments").alias("success_payments"),
            F.sum("refund_payments").alias("refund_payments"),
            M.money_sum(F.sum("gmv_raw")).alias("gmv_usd"),
            M.money_sum(F.sum("refund_raw")).alias("refund_amount_usd"),
        )
        .withColumn("refund_rate", M.ratio("refund_payments", "success_payments"))
    )


def merchant_daily_settlement(fct: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    """Per merchant, settlement day (date of paid_at) and currency: what a payout run settles.

    Success amounts minus refunded amounts, in the payment currency and in
    USD at the master rate. Payments without a settlement time or merchant
    are left out. The fact is reduced per (merchant_key, day, currency)
    before the merchant dimension is joined.
    """
    settled = fct.where(
        F.col("paid_at").isNotNull() & F.col("merchant_key").isNotNull() & F.col("status").isin(SUCCESS, REFUNDED)
    )
    partial = settled.groupBy("merchant_key", F.to_date("paid_at").alias("settlement_day"), "currency").agg(
        M.count_status(SUCCESS).alias("success_payments"),
        M.count_status(REFUNDED).alias("refund_payments"),
        M.sum_amount_if(SUCCESS, "amount").alias("_sales_local"),
        M.sum_amount_if(REFUNDED, "amount").alias("_refunds_local"),
        M.sum_amount_if(SUCCESS).alias("_sales_usd"),
        M.sum_amount_if(REFUNDED).alias("_refunds_usd"),
    )
    merchants = dim_merchant.select(F.col("merchant_key").alias("_mk"), "merchant_id")
    joined = lookup_join(partial, merchants, "merchant_key", "_mk", how="inner")
    return joined.groupBy("merchant_id", "settlement_day", "currency").agg(
        F.sum("success_payments").alias("success_payments"),
        F.sum("refund_payments").alias("refund_payments"),
        M.money_sum(F.sum("_sales_local") - F.sum("_refunds_local")).alias("net_amount_local"),
        M.money_sum(F.sum("_sales_usd") - F.sum("_refunds_usd")).alias("net_amount_usd"),
    )


def user_payment_recency(fct: DataFrame, dim_user: DataFrame, window_days: int = 30) -> DataFrame:
    """Per user: first and last payment day, payments, success GMV, and payments and GMV in the last days.

    "Last days" are the `window_days` days up to the latest created day in
    the fact, the input to customer-tier reviews. Rows without a user or a
    created time are left out; the fact is reduced per user_key before the
    user dimension is joined.
    """
    rows = fct.where(F.col("user_key").isNotNull() & F.col("created_at").isNotNull()).withColumn(
        "_day", F.to_date("created_at")
    )
    latest = rows.agg(F.max("_day")).scalar()
    recent = F.col("_day") > F.date_sub(latest, window_days)
    partial = rows.groupBy("user_key").agg(
        F.min("_day").alias("first_payment_day"),
        F.max("_day").alias("last_payment_day"),
        F.count(F.lit(1)).alias("payments"),
        M.sum_amount_if(SUCCESS).alias("_gmv"),
        F.count_if(recent).alias("recent_payments"),
        F.sum(F.when(recent & (F.col("status") == SUCCESS), F.col("amount_usd")).otherwise(F.lit(0))).alias("_recent_gmv"),
    )
    users = dim_user.select(F.col("user_key").alias("_uk"), "user_id", "vip_level")
    joined = lookup_join(partial, users, "user_key", "_uk", how="inner")
    return joined.groupBy("user_id").agg(
        F.max("vip_level").alias("vip_level"),
        F.min("first_payment_day").alias("first_payment_day"),
        F.max("last_payment_day").alias("last_payment_day"),
        F.sum("payments").alias("payments"),
        M.money_sum(F.sum("_gmv")).alias("gmv_usd"),
        F.sum("recent_payments").alias("recent_payments"),
        M.money_sum(F.sum("_recent_gmv")).alias("recent_gmv_usd"),
    )


def user_retention_cohorts(silver_payments: DataFrame) -> DataFrame:
    """Per week of users' first success payment and week since: how many of them paid again.

    Weeks start on Monday. Weeks in which nobody of a cohort returned are listed, up to the latest week
    with any success payment. After one grouping by user only a row for each pair of weeks is left.
    """
    day = F.to_date("created_at")
    paid = silver_payments.where((F.col("status") == M.SUCCESS) & F.col("created_at").isNotNull())
    weeks = paid.select("user_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    weeks = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    counts = weeks.groupBy("cohort_week", "week").agg(F.count("*").alias("users"))
    cohorts = counts.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "users"))).alias("by_week"), F.max("week").alias("last")
    )
    until = F.max("last").over(Window.partitionBy())  # one row for each week
    rows = cohorts.withColumn("until", until).select(
        "cohort_week", "by_week", F.explode(F.expr("sequence(cohort_week, until, interval 7 days)")).alias("week")
    )
    rows = rows.select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        F.col("by_week")[F.col("cohort_week")].alias("cohort_users"),
        F.coalesce(F.try_element_at("by_week", F.col("week")), F.lit(0)).alias("active_users"),
    )
    return rows.withColumn("retention_rate", M.ratio("active_users", "cohort_users"))
