"""What a drop in weekly GMV is made of."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions import metrics as M
from ledgerhouse.operators.joins import lookup_join


def gmv_drop_drivers(fct: DataFrame, dim_merchant: DataFrame, kpi: DataFrame, drops: DataFrame) -> DataFrame:
    """How much each country, currency, payment method, merchant category and merchant adds to every drop.

    ``drops`` holds the days (``date_day``) to explain; each is compared with the day seven rows earlier in ``kpi``.
    The fact is read once, for those days only, and summed by day and value before anything is joined to it.
    Payments without a known merchant count under the category and merchant NULL.
    """
    week_before = F.lag("date_day", 7).over(Window.orderBy(F.col("date_day").asc_nulls_last()))  # one row for each day
    days = kpi.select("date_day", week_before.alias("before")).join(drops.select("date_day"), "date_day")
    sides = F.explode(F.array(*[F.struct(F.col(c).alias("day"), F.lit(c == "date_day").alias("now")) for c in ("date_day", "before")]))
    days = days.select("date_day", sides.alias("s")).select("date_day", "s.*")

    sales = fct.where(F.col("status") == M.SUCCESS).withColumn("day", F.to_date("created_at"))
    sales = sales.join(F.broadcast(days.select("day").distinct()), "day", "left_semi")
    values = [F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("value")) for c in ("country_code", "currency", "payment_method", "merchant_key")]
    amount = F.sum(F.coalesce("amount_usd", F.lit(0))).alias("usd")
    sums = sales.select("day", "amount_usd", F.explode(F.array(*values)).alias("v")).groupBy("day", "v.dimension", "v.value").agg(amount)

    merchants = dim_merchant.select(F.col("merchant_key").cast("string").alias("key"), "category", "merchant_id")
    by_merchant = lookup_join(sums.where("dimension = 'merchant_key'"), merchants, "value", "key")
    parts = [by_merchant.select("day", F.lit(c).alias("dimension"), F.col(c).alias("value"), "usd") for c in ("category", "merchant_id")]
    sums = sums.where("dimension <> 'merchant_key'").unionByName(parts[0]).unionByName(parts[1])

    total = lambda now: M.money_sum(F.sum(F.when(F.col("now") == now, F.col("usd")).otherwise(0)))
    compared = sums.join(F.broadcast(days), "day").groupBy("date_day", "dimension", "value").agg(
        total(True).alias("gmv_usd"), total(False).alias("gmv_prev_week")
    )
    compared = compared.withColumn("gmv_change", (F.col("gmv_usd") - F.col("gmv_prev_week")).cast(M.MONEY_SUM))
    # every payment has one country, so its changes add up to that of the day
    whole = compared.where("dimension = 'country_code'").groupBy("date_day").agg(F.sum("gmv_change").alias("whole"))
    return compared.join(F.broadcast(whole), "date_day").select(
        "date_day", "dimension", "value", "gmv_usd", "gmv_prev_week", "gmv_change", M.ratio("gmv_change", "whole").alias("share_of_drop")
    )
