"""What a user's profile was at any time: dated versions, and GMV by the tier that held when paying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions import metrics as M
from ledgerhouse.functions import parsing as P
from ledgerhouse.operators.asof import latest_state
from ledgerhouse.plans.silver import UNKNOWN_COUNTRY
from ledgerhouse.operators import cleaning as C


def user_states(raw_history: DataFrame) -> DataFrame:
    """Cleaned profile states, one for each user and time.

    States without a readable time are left out. Of several under one time the highest tier counts, then the last country by name.
    """
    cleaned = raw_history.select(
        "user_id",
        P.parse_timestamp("changed_at").alias("changed_at"),
        C.coerce(P.parse_int("vip_level"), 0).alias("vip_level"),
        C.standardize_text("country_code", "upper", UNKNOWN_COUNTRY).alias("country_code"),
    )
    best = F.max(F.struct("vip_level", "country_code")).alias("_best")
    return cleaned.where("changed_at is not null").groupBy("user_id", "changed_at").agg(best).select("user_id", "changed_at", "_best.*")


def user_versions(states: DataFrame, users: DataFrame) -> DataFrame:
    """Dated versions of every user: a new one wherever country or tier differ from the state before.

    A user of `users` without any state has one version, of the highest tier delivered, since the first registration. ``valid_to`` is the start
    of the next version, NULL for the current one.
    """
    best = F.max(F.struct("vip_level", "country_code")).alias("_best")
    others = users.join(states.select("user_id").distinct(), "user_id", "left_anti").groupBy("user_id").agg(F.min("registered_at").alias("changed_at"), best)
    in_order = Window.partitionBy("user_id").orderBy("changed_at")
    profile = F.struct("vip_level", "country_code")
    new = states.withColumn("_new", ~F.lag(profile).over(in_order).eqNullSafe(profile)).where("_new").drop("_new")
    versions = new.unionByName(others.select("user_id", "changed_at", "_best.*"))
    return versions.select(
        "user_id",
        "country_code",
        "vip_level",
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(in_order).alias("valid_to"),
        F.lead("changed_at").over(in_order).isNull().alias("is_current"),
        F.row_number().over(in_order).alias("version"),
    )


def vip_gmv_at_payment_time(payments: DataFrame, states: DataFrame, currencies: DataFrame) -> DataFrame:
    """Paying users, payments and success GMV by the tier that each user had when paying; NULL where none is known."""
    rates = F.broadcast(currencies.groupBy("currency_code").agg(F.max("to_usd_rate").alias("_rate")))  # one row for each currency
    usd = F.when(F.col("status") == M.SUCCESS, M.convert_amount("amount", "_rate")).alias("usd")
    paid = payments.join(rates, F.col("currency") == F.col("currency_code"), "left").select("user_id", "created_at", usd)
    known = latest_state(paid, states.select("user_id", "changed_at", "vip_level"), "user_id", "created_at", "changed_at")
    # summed for each user first, so that users are counted without keeping them apart for each tier
    users = known.groupBy(F.col("state.vip_level").alias("vip_level"), "user_id").agg(F.count("*").alias("payments"), F.sum("usd").alias("usd"))
    return users.groupBy("vip_level").agg(
        F.count("user_id").alias("paying_users"), F.sum("payments").alias("payments"), M.money_sum(F.coalesce(F.sum("usd"), F.lit(0))).alias("gmv_usd")
    )
