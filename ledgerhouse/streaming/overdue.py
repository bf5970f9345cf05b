"""Alerts for payments that stay pending too long, kept current from the payment stream.

Spark's streaming aggregation keeps one row of state for each payment: its earliest time, and whether any record has
settled it. A micro-batch hands on the payments it touched. They update a stored table of open payments, which
also tells which alerts stand, and each alert raised or withdrawn is written down once in a log.

Time is that of the records: the latest ``created_at`` seen so far. Arrival order and repeated records don't matter.
All steps of a micro-batch can be repeated: the log is written before the open payments, so a repeated
batch either finds the same changes again or none.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions import metrics as M
from ledgerhouse.plans.silver import clean_payment_columns
from ledgerhouse.sources.store import TableStore
from ledgerhouse.streaming.payments import FILES_PER_TRIGGER, _replace_changed, payment_stream

OPEN = ("stream", "open_payments")
LOG = ("stream", "overdue_alert_log")
CLOCK = ("stream", "overdue_clock")
OPEN_SCHEMA = "payment_id string, pending_since timestamp_ntz, overdue boolean, day date"


def payment_states(raw: DataFrame) -> DataFrame:
    """Per payment_id: its earliest and latest created_at, and whether any record has a status other than pending."""
    return clean_payment_columns(raw).groupBy("payment_id").agg(
        F.min("created_at").alias("pending_since"),
        F.max("created_at").alias("latest"),
        F.bool_or(F.col("status") != M.PENDING).alias("settled"),
    )


def _apply(store: TableStore, touched: DataFrame, batch: str, max_age: dt.timedelta) -> None:
    """Bring alerts up to date with the states of the payments that a micro-batch touched."""
    touched = store.stage(touched, "touched")
    clock = touched.agg(F.max("latest")).first()[0]
    if store.is_complete(*CLOCK):
        clock = max(filter(None, [clock, store.read(*CLOCK).first()[0]]), default=None)
    store.write(store.spark.createDataFrame([(clock,)], "clock timestamp_ntz"), *CLOCK)

    known = store.read(*OPEN) if store.is_complete(*OPEN) else store.spark.createDataFrame([], OPEN_SCHEMA)
    known = known.select("payment_id", "pending_since", F.lit(False).alias("settled"), "overdue", F.lit(0).alias("turn"))
    new = touched.select("payment_id", "pending_since", "settled", F.lit(False).alias("overdue"), F.lit(1).alias("turn"))
    newest = F.max_by(F.struct("pending_since", "settled"), "turn").alias("s")
    rows = known.unionByName(new).groupBy("payment_id").agg(newest, F.bool_or("overdue").alias("was_overdue"))
    waits = ~F.col("s.settled") & F.col("s.pending_since").isNotNull()
    late = F.coalesce(F.col("s.pending_since") < F.lit(clock).cast("timestamp_ntz") - F.lit(max_age), F.lit(False))
    rows = rows.select("payment_id", "s.pending_since", waits.alias("open"), (waits & late).alias("overdue"), "was_overdue")
    rows = store.stage(rows, "open-payments")

    changed = rows.where("overdue <> was_overdue").select(
        "payment_id", "pending_since", F.when(F.col("overdue"), "raised").otherwise("withdrawn").alias("event"), F.lit(batch).alias("batch")
    )
    if not changed.isEmpty():
        store.write(changed, *LOG, partition_by="batch", replace=[batch])
    _replace_changed(store, OPEN, rows.where("open").select("payment_id", "pending_since", "overdue", F.to_date("pending_since").alias("day")), "day")


def maintain_overdue_alerts(
    spark: SparkSession,
    input_dir: str,
    root: str,
    checkpoint_dir: str,
    max_age: dt.timedelta = dt.timedelta(hours=24),
    fmt: str = "parquet",
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Payments that have been pending for more than ``max_age``: ``payment_id`` and ``pending_since``.

    A payment is pending while all its records say so; the first other record settles it for good, whether it arrives
    before or after. Payments without any valid time raise no alert. Each micro-batch reads the
    open payments, not the settled ones, and rewrites the days on which one changes. Give each stream a ``root`` of its own.
    """
    store = TableStore(spark, root)

    def apply(touched: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(store.read_text(f"{checkpoint_dir}/metadata"))["id"]
        _apply(store, touched, f"{stream_id}-{batch_id}", max_age)

    states = payment_states(payment_stream(spark, input_dir, fmt, files_per_trigger))
    writer = states.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    alerts = store.read(*OPEN) if store.is_complete(*OPEN) else spark.createDataFrame([], OPEN_SCHEMA)
    return alerts.where("overdue").select("payment_id", "pending_since")
