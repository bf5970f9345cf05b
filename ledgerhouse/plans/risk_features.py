"""What was known about a payment's user and merchant just before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions import metrics as M

WEEK = 7 * 86_400
_START = "timestampdiff(SECOND, timestamp_ntz'1970-01-01 00:00:00', created_at)"


def _earlier(points: DataFrame) -> DataFrame:
    """`points` with the ``payments``, ``failed`` and latest time of all strictly earlier points of their key.

    Sums run within each key and day and begin with those of the days before, so a very busy key is shared by many tasks.
    """
    key = ["side", "key"]
    points = points.withColumn("day", F.expr("floor(at / 86400)"))
    days = points.groupBy(*key, "day").agg(*(F.sum(c).alias(c) for c in ("n", "f")), F.max("seen").alias("seen"))
    before = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*key, "day", *(F.sum(c).over(before).alias(c) for c in ("n", "f")), F.max("seen").over(before).alias("seen"), F.expr("day * 86400 - 1").alias("at"))
    so_far = Window.partitionBy(*key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows = points.withColumn("point", F.lit(True)).unionByName(carried.withColumn("point", F.lit(False)), allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(name) for c, name in (("n", "payments"), ("f", "failed"))]
    return rows.select("payment_id", "side", "point", "at", *sums, F.max("seen").over(so_far).alias("latest")).where("point")


def payment_history_features(payments: DataFrame) -> DataFrame:
    """For every payment, the earlier payments and failures of its user and the merchant's in the seven days before.

    Only payments created strictly earlier count. A payment without a created time has no features and counts for no other.
    """
    failed = (F.col("status") == M.FAILED).cast("long")
    rows = payments.select("payment_id", "user_id", "merchant_id", failed.alias("f"), F.expr(_START).alias("at"))
    dated = rows.where("at is not null").select("*", F.lit(1).cast("long").alias("n"), F.col("at").alias("seen"))
    none = {"f": F.lit(0).cast("long"), "n": F.lit(0).cast("long"), "seen": F.lit(None).cast("long")}
    users = dated.withColumn("side", F.lit("user")).withColumn("key", F.col("user_id"))
    merchants = dated.withColumn("side", F.lit("merchant")).withColumn("key", F.col("merchant_id"))
    # what the merchant had a week earlier is taken off again; these points count for none
    week_ago = merchants.withColumns(none | {"at": F.col("at") - WEEK, "payment_id": F.col("payment_id")}).withColumn("ago", F.lit(True))
    points = users.unionByName(merchants).withColumn("ago", F.lit(False)).unionByName(week_ago).drop("user_id", "merchant_id")
    known = _earlier(points.withColumn("payment_id", F.struct("payment_id", "ago"))).select("payment_id.*", "side", "at", "payments", "failed", "latest")
    pick = lambda side, value: F.max(F.when(F.col("side") == side, F.when(~F.col("ago"), value)))
    since = lambda c: F.sum(F.when(F.col("side") == "merchant", F.when(F.col("ago"), -F.col(c)).otherwise(F.col(c))))
    found = known.groupBy("payment_id").agg(
        pick("user", F.col("payments")).alias("user_payments"),
        pick("user", F.col("failed")).alias("user_failed"),
        pick("user", F.col("at") - F.col("latest")).alias("seconds_since_last"),
        since("payments").alias("merchant_payments_7d"),
        M.ratio(since("failed"), since("payments")).alias("merchant_failure_rate_7d"),
    )
    return found.unionByName(rows.where("at is null").select("payment_id"), allowMissingColumns=True)
