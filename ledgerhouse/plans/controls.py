"""Payment controls: refunds matched to their sales, orders charged twice, and bursts of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions import metrics as M


def refund_matching(payments: DataFrame, refund_links: DataFrame) -> DataFrame:
    """Every refund of the silver payments with the sale it reverses and how well the two fit.

    The outcome is the first that applies: unlinked, ambiguous (links to several sales), sale_missing,
    not_a_sale, currency_differs, over_refunded (all sound refunds of the sale exceed it), matched.
    """
    links = refund_links.where("refunded_payment_id is not null").groupBy("payment_id").agg(
        F.min("refunded_payment_id").alias("_first"), F.max("refunded_payment_id").alias("_last")
    )
    refunds = payments.where(F.col("status") == M.REFUNDED).select("payment_id", F.col("amount").alias("refund_amount"), "currency")
    refunds = refunds.join(links, "payment_id", "left").withColumn(
        "sale_payment_id", F.when(F.col("_first") == F.col("_last"), F.col("_first"))
    )
    sales = payments.select(
        F.col("payment_id").alias("_sale"), F.col("amount").alias("sale_amount"), F.col("currency").alias("_currency"), "status"
    )
    outcome = (
        F.when(F.col("_first").isNull(), "unlinked")
        .when(F.col("sale_payment_id").isNull(), "ambiguous")
        .when(F.col("_sale").isNull(), "sale_missing")
        .when(~F.col("status").eqNullSafe(F.lit(M.SUCCESS)), "not_a_sale")
        .when(F.coalesce(F.col("currency") != F.col("_currency"), F.lit(True)), "currency_differs")
    )
    joined = refunds.join(sales, F.col("sale_payment_id") == F.col("_sale"), "left").withColumn("_outcome", outcome)
    # refunds without one sale are groups of their own, so they don't meet in one partition
    same_sale = Window.partitionBy(F.coalesce("sale_payment_id", "payment_id"))
    given_back = F.sum(F.when(F.col("_outcome").isNull(), F.col("refund_amount"))).over(same_sale)
    return joined.withColumn("_given_back", given_back).select(
        "payment_id",
        "sale_payment_id",
        "refund_amount",
        "sale_amount",
        F.coalesce("_outcome", F.when(F.col("_given_back") > F.col("sale_amount"), "over_refunded").otherwise("matched")).alias("outcome"),
    )


def double_charged_orders(payments: DataFrame, currencies: DataFrame) -> DataFrame:
    """Orders with two or more successful charges above 0: what was taken beyond the first, and given back, in USD."""
    rates = currencies.groupBy("currency_code").agg(F.max("to_usd_rate").alias("_rate"))
    usd = F.coalesce(M.convert_amount("amount", "_rate"), F.lit(0).cast(M.MONEY))
    charge = (F.col("status") == M.SUCCESS) & (F.col("amount") > 0)
    first = F.min(F.when(charge, F.struct(F.col("created_at").isNull().alias("late"), "created_at", "payment_id", usd.alias("usd"))))
    total = lambda which: M.money_sum(F.coalesce(F.sum(F.when(which, usd)), F.lit(0)))
    orders = payments.join(rates, F.col("currency") == F.col("currency_code"), "left").groupBy("order_id").agg(
        F.count_if(charge).alias("charges"), first.alias("_first"), total(charge).alias("_taken"), total(F.col("status") == M.REFUNDED).alias("refunded_usd")
    )
    return orders.where("charges >= 2").select(
        "order_id",
        "charges",
        F.col("_first.payment_id").alias("first_payment_id"),
        M.money_sum(F.col("_taken") - F.col("_first.usd")).alias("excess_usd"),
        "refunded_usd",
    )


def rapid_payment_bursts(payments: DataFrame, max_gap_minutes: int = 30, min_payments: int = 3) -> DataFrame:
    """Runs of a user's payments, each at most ``max_gap_minutes`` after the one before, with ``min_payments`` or more.

    Most payments have no other near them. They are left out before the runs are counted, which takes memory for each run.
    """
    in_order = Window.partitionBy("user_id").orderBy("created_at")
    apart = lambda gap: F.coalesce(gap > F.make_dt_interval(mins=F.lit(max_gap_minutes)), F.lit(True))
    dated = payments.where("created_at is not null").select("user_id", "created_at", "status", "merchant_id").withColumns({
        "_starts": apart(F.col("created_at") - F.lag("created_at").over(in_order)),
        "_ends": apart(F.lead("created_at").over(in_order) - F.col("created_at")),
    })
    runs = dated.where("not (_starts and _ends)") if min_payments > 1 else dated
    numbered = runs.withColumn("_burst", F.sum(F.col("_starts").cast("int")).over(in_order))
    return (
        numbered.groupBy("user_id", "_burst")
        .agg(
            F.min("created_at").alias("burst_start"),
            F.max("created_at").alias("burst_end"),
            F.count("*").alias("payments"),
            F.count_if(F.col("status") == "failed").alias("failed_payments"),
            F.countDistinct("merchant_id").alias("merchants"),
        )
        .where(F.col("payments") >= min_payments)
        .drop("_burst")
    )


def failed_order_recovery(payments: DataFrame, currencies: DataFrame) -> DataFrame:
    """Per payment method of the first attempt: orders that began with a failed payment, and how many were paid after all.

    The first attempt is the earliest dated payment of an order, ties going to the least payment_id. What the unpaid
    orders would have brought is the USD amount of their first attempts; amounts without a rate add 0.
    """
    rates = currencies.groupBy("currency_code").agg(F.max("to_usd_rate").alias("_rate"))
    usd = F.coalesce(M.convert_amount("amount", "_rate"), F.lit(0).cast(M.MONEY))
    first = F.min(F.struct("created_at", "payment_id", "status", "payment_method", usd.alias("usd"))).alias("first")
    paid_at = F.min(F.when(F.col("status") == M.SUCCESS, F.col("created_at"))).alias("paid_at")
    dated = payments.where("created_at is not null").join(F.broadcast(rates), F.col("currency") == F.col("currency_code"), "left")
    orders = dated.groupBy("order_id").agg(first, paid_at).where(F.col("first.status") == M.FAILED)
    seconds = F.unix_seconds(F.col("paid_at").cast("timestamp")) - F.unix_seconds(F.col("first.created_at").cast("timestamp"))
    # orders recovered equally fast become one row, so the median holds each duration once
    counts = orders.groupBy(F.col("first.payment_method").alias("payment_method"), seconds.alias("seconds")).agg(
        F.count("*").alias("n"), F.sum("first.usd").alias("usd")
    )
    recovered = F.col("seconds").isNotNull()
    return counts.groupBy("payment_method").agg(
        F.sum("n").alias("failed_orders"),
        F.coalesce(F.sum(F.when(recovered, F.col("n"))), F.lit(0)).alias("recovered_orders"),
        M.ratio(F.coalesce(F.sum(F.when(recovered, F.col("n"))), F.lit(0)), F.sum("n")).alias("recovery_rate"),
        F.percentile("seconds", 0.5, F.col("n")).alias("median_seconds"),
        M.money_sum(F.coalesce(F.sum(F.when(~recovered, F.col("usd"))), F.lit(0))).alias("lost_usd"),
    )
