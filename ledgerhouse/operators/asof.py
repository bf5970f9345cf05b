"""As-of lookups of dated snapshots: validity intervals and a backward as-of join.

Snapshots (a key, a start date, a value) are turned into intervals
[start, next start) per key; the latest is open-ended. Looking up a day
then means finding the interval that contains it.

The join never compares a row with every interval of its key. Closed
intervals are expanded into one row per (key, day) they cover, bounded by the
number of keys times the days the snapshots span, and looked up by an exact
equi-join; days on or after the latest snapshot take the open-ended interval
through a second equi-join on the key alone. Both lookup tables are small
and size-checked before broadcasting; beyond the limit they are joined by
shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.operators.joins import BROADCAST_MAX_ROWS, is_small


def snapshot_intervals(
    snapshots: DataFrame,
    key: str,
    start: str,
    value: str,
) -> DataFrame:
    """One row per (key, start) with the governing value and the next start date.

    Rows with a NULL key or start are dropped. When several snapshots share a
    (key, start), the greatest non-NULL value governs (NULL only if all are
    NULL). `next_<start>` is the next later start of the same key, NULL for
    the latest. A NULL value still occupies its interval.
    """
    governing = (
        snapshots.where(F.col(key).isNotNull() & F.col(start).isNotNull())
        .groupBy(key, start)
        .agg(F.max(value).alias(value))
    )
    w = Window.partitionBy(key).orderBy(F.col(start).asc())
    return governing.withColumn(f"next_{start}", F.lead(start).over(w))


def asof_lookup(
    df: DataFrame,
    intervals: DataFrame,
    key: str,
    day: Column,
    interval_key: str,
    start: str,
    value: str,
    prefix: str = "asof_",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Add `<prefix>start` and `<prefix>value` from the interval containing `day`.

    Backward, inclusive, no tolerance: the interval with start <= day <
    next start (or open-ended). A NULL day, a day before the key's first
    snapshot or an unknown key keeps the row with NULLs; rows never multiply,
    because intervals of one key do not overlap.
    """
    next_start = f"next_{start}"
    closed = intervals.where(F.col(next_start).isNotNull())
    daily = closed.select(
        F.col(interval_key).alias("_asof_key"),
        F.explode(F.sequence(F.col(start), F.date_sub(F.col(next_start), 1))).alias("_asof_day"),
        F.col(start).alias("_asof_start"),
        F.col(value).alias("_asof_value"),
    )
    latest = intervals.where(F.col(next_start).isNull()).select(
        F.col(interval_key).alias("_last_key"),
        F.col(start).alias("_last_start"),
        F.col(value).alias("_last_value"),
    )
    if is_small(daily, broadcast_max_rows):
        daily = F.broadcast(daily)
    if is_small(latest, broadcast_max_rows):
        latest = F.broadcast(latest)
    with_day = df.withColumn("_day", day)
    joined = with_day.join(
        daily,
        (F.col(key) == F.col("_asof_key")) & (F.col("_day") == F.col("_asof_day")),
        "left",
    ).join(latest, (F.col(key) == F.col("_last_key")) & (F.col("_day") >= F.col("_last_start")), "left")
    return joined.select(
        *df.columns,
        F.coalesce(F.col("_asof_start"), F.col("_last_start")).alias(f"{prefix}{start}"),
        F.when(F.col("_asof_start").isNotNull(), F.col("_asof_value"))
        .otherwise(F.col("_last_value"))
        .alias(f"{prefix}{value}"),
    )


def latest_state(events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str) -> DataFrame:
    """Each event with the latest state of its key at or before its time: a struct ``state`` of the other columns of `states`.

    `states` has one row for each key and time; rows without a time don't count. ``state`` is NULL where there is none, as it is for
    events without a time. Both sides may be large. They are put in order for each key and day, and each day begins with the last
    state of the days before, so a key with very many events or states is shared by as many tasks as it has days.
    """
    keys = [F.col(key).alias("_key"), F.to_date("_time").alias("_day")]
    values = F.struct(*[c for c in states.columns if c not in (key, state_time)]).alias("state")
    changes = states.withColumn("_time", F.col(state_time)).where("_time is not null").select(*keys, "_time", values)
    dated = events.withColumn("_time", F.col(event_time))
    days = dated.select(*keys).where("_day is not null").groupBy("_key", "_day").agg(F.lit(True).alias("_asked"))
    last = changes.groupBy("_key", "_day").agg(F.max_by("state", "_time").alias("state"))
    by_day = days.unionByName(last, allowMissingColumns=True).groupBy("_key", "_day").agg(F.max("_asked").alias("_asked"), F.max("state").alias("state"))
    before = F.last("state", ignorenulls=True).over(Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    carried = by_day.withColumn("state", before).where("_asked and state is not null").select("_key", "_day", F.lit(None).cast("timestamp_ntz").alias("_time"), "state")
    rows = dated.select(*keys, "_time", F.struct(*events.columns).alias("_event")).unionByName(changes.unionByName(carried), allowMissingColumns=True)
    # an event without a time is alone: nothing is known of it
    alone = F.when(F.col("_day").isNull(), F.struct("_event"))
    in_order = Window.partitionBy("_key", "_day", alone).orderBy(F.col("_time").asc_nulls_first())
    return rows.withColumn("state", F.last("state", ignorenulls=True).over(in_order)).where("_event is not null").select("_event.*", "state")
