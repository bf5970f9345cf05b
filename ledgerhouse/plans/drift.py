"""How the payments of one delivery are distributed, and how far the next delivery departs from that.

A delivery is reduced to a profile when it arrives: counts of each value of the columns with few values,
and evenly spaced quantiles of the amount. Later deliveries are compared with the profile; the payments aren't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions import metrics as M
from ledgerhouse.sources.store import TableStore

PROFILES = ("quality", "delivery_profiles")
CATEGORIES = ("country_code", "currency", "payment_method", "status")
#: Quantiles kept of the amount. Distances are off by at most one in so many, and twice the error of the quantiles.
QUANTILES = 400
ACCURACY = 2000


def delivery_profiles(payments: DataFrame, currencies: DataFrame) -> DataFrame:
    """Profiles of the payments of each ``delivery``, a column of `payments`.

    One row for each delivery, column and value with its number of payments, and one for the amount in USD with its quantiles.
    """
    rates = F.broadcast(currencies.groupBy("currency_code").agg(F.max("to_usd_rate").alias("_rate")))  # one row for each currency
    rows = payments.join(rates, F.col("currency") == F.col("currency_code"), "left").withColumn("usd", M.convert_amount("amount", "_rate"))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORIES]))
    # one row for each combination of values before they are taken apart
    counted = rows.groupBy("delivery", *CATEGORIES).agg(F.count("*").alias("n")).select("delivery", "n", pairs.alias("p"))
    counts = counted.groupBy("delivery", "p.column_name", "p.value").agg(F.sum("n").alias("payments"))
    places = [(i + 0.5) / QUANTILES for i in range(QUANTILES)]
    amounts = rows.groupBy("delivery").agg(
        F.lit("amount_usd").alias("column_name"), F.count("*").alias("payments"), F.percentile_approx(F.col("usd").cast("double"), places, ACCURACY).alias("quantiles")
    )
    return counts.unionByName(amounts, allowMissingColumns=True)


def record_deliveries(store: TableStore, payments: DataFrame, currencies: DataFrame) -> DataFrame:
    """Profile deliveries and keep the result, replacing only profiles of the same deliveries; returns all stored profiles."""
    new = store.stage(delivery_profiles(payments, currencies), "profiles")
    arrived = [r.delivery for r in new.select("delivery").distinct().collect()]  # a few for each load
    return store.write(new, *PROFILES, partition_by="delivery", replace=arrived)


def drift_report(profiles: DataFrame, max_distance: float = 0.10) -> DataFrame:
    """For each delivery but the first, how far each column has moved from the delivery before.

    The distance of the amount is the greatest difference between the shares of payments up to any amount; that of
    other columns is half the sum of the differences between the shares of each value, a missing value included.
    """
    order = Window.orderBy("delivery")  # one row for each delivery
    pairs = profiles.where("column_name = 'amount_usd'").select(
        "delivery", "payments", "quantiles", *[F.lag(c).over(order).alias(f"{c}_before") for c in ("delivery", "payments", "quantiles")]
    ).where("delivery_before is not null")
    upto = lambda quantiles, x: F.size(F.filter(quantiles, lambda q: q <= x))
    gaps = F.transform(F.array_union("quantiles", "quantiles_before"), lambda x: F.abs(upto("quantiles", x) - upto("quantiles_before", x)))
    amounts = pairs.select("delivery", F.lit("amount_usd").alias("column_name"), "payments", (F.array_max(gaps) / QUANTILES).alias("distance"))

    totals = F.broadcast(pairs.drop("quantiles", "quantiles_before"))
    values = profiles.where("column_name <> 'amount_usd'").select("delivery", "column_name", "value", F.col("payments").alias("n"))
    now = values.join(totals, "delivery").select("delivery", "column_name", "value", (F.col("n") / F.col("payments")).alias("share"))
    before = values.withColumnRenamed("delivery", "delivery_before").join(totals, "delivery_before").select(
        "delivery", "column_name", "value", (-F.col("n") / F.col("payments_before")).alias("share")
    )
    moved = now.unionByName(before).groupBy("delivery", "column_name", "value").agg(F.sum("share").alias("moved"))
    others = moved.groupBy("delivery", "column_name").agg((F.sum(F.abs("moved")) / 2).alias("distance"))
    others = others.join(totals, "delivery").select("delivery", "column_name", "payments", "distance")
    return amounts.unionByName(others).withColumn("drifted", F.coalesce(F.col("distance") > max_distance, F.lit(False)))
