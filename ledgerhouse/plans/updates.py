"""Bringing a fully refreshed warehouse up to date with a batch of payments.

A load lands the batch beside the stored raw payments, merges it into silver, looks up
dimension keys only for payments that changed, and replaces only the summary days
these touch. Every table records which versions of its parents it was made from, so a
table is computed again only if a parent has changed, and a load that was stopped goes
on where it stopped when it is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.operators.keys import add_dense_key
from ledgerhouse.plans import incremental, marts, star
from ledgerhouse.plans.incremental import SILVER, SUMMARY, common_ids, with_ids
from ledgerhouse.plans.warehouse import MART_TABLES, Warehouse, build_in_order
from ledgerhouse.sources.raw import RAW_COLUMNS
from ledgerhouse.sources.store import TableStore, among

RAW = ("raw", "raw_payments")
DATES = ("gold", "dim_date")
FACT = ("gold", "fct_payments")
#: What each table that payments change is made from; all other tables stay as the refresh stored them.
PARENTS = {name: [FACT] for name in MART_TABLES} | {
    "dim_date": [SILVER],
    "fct_payments": [SILVER],
    "currency_rate_impact": [SILVER],
    "data_quality_audit": [RAW, SILVER],
    "quality_report": [FACT, SUMMARY, ("mart", "data_quality_audit")],
}
CHANGES_SCHEMA = "table_name string, row_count bigint, rows_added bigint, rows_removed bigint"


class LoadedWarehouse(Warehouse):
    """The tables of a warehouse folder, without source files; stale ones are built when asked for."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, root)

    def inputs_of(self, layer: str, name: str) -> str | None:
        own = self.store.state(layer, name) or {}
        parents = [self.store.state(*p) for p in PARENTS.get(name, [])]
        if all(p["inputs"] == own.get("inputs") for p in parents):  # all of one refresh
            return own.get("inputs")
        return " ".join(p["path"] for p in parents)

    def is_current(self, layer: str, name: str) -> bool:
        return self.store.is_complete(layer, name, self.inputs_of(layer, name))

    def silver_payments(self) -> DataFrame:
        return incremental.read_silver(self.store)


def load_payments(spark: SparkSession, root: str, batch_raw: DataFrame, parallelism: int = 4) -> DataFrame:
    """Load a batch of raw payments into the warehouse that a full refresh left in `root`.

    Afterwards every table holds what a full refresh over all payments would store.
    Returns a row for silver_payments, dim_date, fct_payments and each mart: its
    ``row_count``, and the ``rows_added`` and ``rows_removed`` by this load. A changed row
    counts in both; payment_key, which shifts when payments are added, is left out of the
    comparison. A batch with the same rows as an earlier one is that batch, and loading
    it again changes nothing. An empty batch changes nothing either.
    """
    wh = LoadedWarehouse(spark, root)
    store = wh.store
    reported = [SILVER, DATES, FACT, *(("mart", name) for name in MART_TABLES)]
    before = {t: (store.state(*t)["path"], store.read(*t)) for t in reported}  # superseded files stay readable
    fact_fits, summary_fits = wh.is_current(*FACT), wh.is_current(*SUMMARY)

    batch = store.stage(batch_raw.select(*RAW_COLUMNS["payments"]), "load")
    _land(store, batch)
    ids = store.stage(batch.select("payment_id").distinct(), "load-ids")
    old = store.stage(incremental.silver_rows_for(store, ids, mostly_new=True), "old-rows")
    incremental.merge_payments(store, batch)
    new = store.stage(incremental.silver_rows_for(store, ids), "new-rows")
    changed = store.stage(old.exceptAll(new).unionByName(new.exceptAll(old)).select("payment_id", "created_at").distinct(), "changed")

    if fact_fits and not wh.is_current(*FACT):
        _replace_fact_rows(wh, new, changed.select("payment_id").distinct())
        days = [r.day for r in changed.select(F.to_date("created_at").alias("day")).distinct().collect()]  # one for each calendar day
        if summary_fits and days:
            rows = store.read(*FACT).withColumn("_day", F.to_date("created_at")).where(among("_day", days)).drop("_day")
            inputs = wh.inputs_of(*SUMMARY)
            store.write(marts.daily_payment_summary(rows), *SUMMARY, inputs=inputs, partition_by="date_day", replace=days)
    last = [wh.quality_report] if store.is_complete("checks", "quality_report") else []
    build_in_order([[wh.dim_date, wh.fct_payments], [getattr(wh, name) for name in MART_TABLES], last], parallelism)

    report = []
    for table in reported:
        path, earlier = before[table]
        record, now = store.state(*table), store.read(*table)
        if table == SILVER:
            counts = _changes(old, new)
        elif record["path"] == path:
            counts = (0, 0)
        elif table == FACT and fact_fits:
            counts = _changes(with_ids(earlier, common_ids(store, earlier, ids)), with_ids(now, ids))
        else:
            counts = _changes(earlier, now)
        report.append((table[1], record["rows"], *counts))
    return spark.createDataFrame(report, CHANGES_SCHEMA)


def _land(store: TableStore, batch: DataFrame) -> None:
    """Add the batch to the raw payments, under a name that follows from its rows."""
    marks = batch.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)")).alias("digest")).first()
    if marks.n:
        store.add(batch, *RAW, part=f"load-{marks.n}-{marks.digest}")


def _replace_fact_rows(wh: LoadedWarehouse, payments: DataFrame, changed: DataFrame) -> None:
    """Write the fact anew with the rows of changed payments replaced; all others keep the keys they have."""
    fact = wh.store.read(*FACT)
    stored = with_ids(fact, common_ids(wh.store, fact, changed), "left_anti").drop("payment_key")
    dims = [wh.dim_user(), wh.dim_merchant(), wh.dim_currency()]
    sizes = {name: wh.row_count("gold", name) for name in ("dim_user", "dim_merchant", "dim_currency")}
    rows = stored.unionByName(star.fact_rows(with_ids(payments, changed), *dims, sizes))
    size = wh.row_count(*SILVER)
    fact = add_dense_key(rows, ["payment_id", "user_key", "merchant_key"], "payment_key", wh.store, rows=size)
    wh.store.write(fact, *FACT, inputs=wh.inputs_of(*FACT))


def _changes(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """How many rows `new` has that `old` hasn't, and the reverse; repeated rows count as often as they occur."""
    columns = [c for c in new.columns if c != "payment_key"]
    both = new.select(*columns, F.lit(1).alias("_n")).unionByName(old.select(*columns, F.lit(-1).alias("_n")))
    more = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    found = more.agg(F.sum(F.greatest("_n", F.lit(0))), F.sum(F.greatest(-F.col("_n"), F.lit(0)))).first()
    return found[0] or 0, found[1] or 0
