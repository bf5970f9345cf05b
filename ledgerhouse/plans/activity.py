"""Active users over any range of days, from one small summary a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a summary: 2**14 counters, 16 KB a day. The standard error is 0.8 %.
LOG_COUNTERS = 14


def daily_user_sketches(payments: DataFrame) -> DataFrame:
    """For each created day a mergeable sketch of its different users: ``date_day``, ``users``."""
    dated = payments.where("created_at is not null and user_id is not null")
    return dated.groupBy(F.to_date("created_at").alias("date_day")).agg(F.hll_sketch_agg("user_id", LOG_COUNTERS).alias("users"))


def active_users(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """`ranges`, rows that each have a ``first_day`` and a ``last_day``, with the estimated number of different ``active_users`` in them.

    Only the daily sketches are read. A user active on several days counts once.
    """
    day = F.explode_outer(F.when(F.col("first_day") <= F.col("last_day"), F.sequence("first_day", "last_day"))).alias("date_day")
    merged = ranges.distinct().select("*", day).join(sketches, "date_day", "left").groupBy(*ranges.columns).agg(F.hll_union_agg("users").alias("users"))
    return merged.select(*ranges.columns, F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).cast("double").alias("active_users"))


def active_users_rolling(sketches: DataFrame, days: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For each of `days` the users active in the `spans` of days that end with it: ``users_1d`` and so on."""
    ranges = days.select(F.col("date_day").alias("last_day"), F.explode(F.array(*map(F.lit, spans))).alias("span"))
    counted = active_users(sketches, ranges.withColumn("first_day", F.date_sub("last_day", F.col("span") - 1)))
    columns = [F.max(F.when(F.col("span") == n, F.col("active_users"))).alias(f"users_{n}d") for n in spans]
    return counted.groupBy(F.col("last_day").alias("date_day")).agg(*columns)
