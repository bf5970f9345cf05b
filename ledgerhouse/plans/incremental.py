"""Incremental maintenance: upserting payments, refreshing only touched days, month partitions, user history.

The stored silver table is partitioned by a hash bucket of payment_id. New
payments are added to their buckets in new files; only a bucket in which a
batch changes a stored payment is written again. Choosing the surviving copy of
a payment is a minimum over a total order, so merging the stored survivors with
a batch gives the same table as deduplicating everything at once, in any batch
order, and replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions import metrics as M
from ledgerhouse.operators import cleaning as C
from ledgerhouse.operators.joins import BROADCAST_MAX_ROWS
from ledgerhouse.plans import marts, silver, star
from ledgerhouse.sources.raw import RAW_COLUMNS
from ledgerhouse.sources.store import TableStore, among

# The stored table gets a bucket for so many payments when it is first written, and at least LEAST_BUCKETS.
PAYMENTS_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 8
SILVER = ("silver", "silver_payments")
# What the record of the silver table names as its input after an upsert.
MERGED = "merged batches"


def payment_bucket(buckets: int) -> F.Column:
    """Hash bucket of payment_id that partitions the stored payment tables."""
    return F.pmod(F.xxhash64("payment_id"), F.lit(buckets)).cast("int")


def with_ids(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose payment_id is among `ids` or, with left_anti, isn't; a missing id is an id too."""
    ids = ids.select(F.col("payment_id").alias("_id"))
    return rows.join(ids, F.col("payment_id").eqNullSafe(F.col("_id")), how)


def common_ids(store: TableStore, rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Those of the different `ids` that `rows` has.

    Most payments of a batch are new, so these are few. They are then broadcast: only ids are shuffled to find them, and
    whole payments stay where they are.
    """
    found = store.stage(with_ids(ids.select("payment_id"), rows.select("payment_id")), "common-ids")
    return F.broadcast(found) if found.count() <= BROADCAST_MAX_ROWS else found


def merge_payments(store: TableStore, batch_raw: DataFrame) -> DataFrame:
    """Upsert a batch of raw payments into the stored silver payments table.

    Per payment_id the copy that silver_payments would keep wins among the
    stored survivor and the batch's copies. The raw text of each survivor is
    kept in the column ``raw``, because later ties are broken on raw text.
    The first upsert after a full refresh starts from the raw payments that the refresh stored.
    Returns the stored silver table.
    """
    columns, order = RAW_COLUMNS["payments"], silver.payment_dedup_order()
    batch = batch_raw.select(*columns)
    if not store.is_complete(*SILVER, MERGED):
        if store.is_complete("raw", "raw_payments"):
            batch = store.read("raw", "raw_payments").select(*columns).unionByName(batch)
        winners = store.stage(C.dedup_few_repeats(batch, ["payment_id"], order, store), "winners")
        _write_silver(store, winners, max(LEAST_BUCKETS, winners.count() // PAYMENTS_PER_BUCKET), None)
        return read_silver(store)

    buckets = store.state(*SILVER)["buckets"]
    batch = store.stage(C.dedup_few_repeats(batch, ["payment_id"], order, store), "batch")
    stored = store.read(*SILVER, parts=batch_buckets(batch, buckets))
    both = common_ids(store, stored, batch)
    copies = with_ids(stored.select("raw.*"), both).withColumn("_new", F.lit(False)).unionByName(with_ids(batch, both).withColumn("_new", F.lit(True)))
    best = store.stage(C.dedup_earliest(copies, ["payment_id"], [*order, F.col("_new")]).select("payment_id", "_new"), "best-copies")
    few = F.broadcast if best.count() <= BROADCAST_MAX_ROWS else lambda ids: ids
    new = with_ids(batch, few(best.where("not _new")), "left_anti")
    if new.isEmpty():
        return read_silver(store)
    replaced = best.where("_new")
    changed = batch_buckets(replaced, buckets)
    kept = with_ids(store.read(*SILVER, parts=changed).select("raw.*"), few(replaced), "left_anti")
    _write_silver(store, new.unionByName(kept), buckets, changed)
    return read_silver(store)


def _write_silver(store: TableStore, winners: DataFrame, buckets: int, changed: list[int] | None) -> None:
    raw = F.struct(*RAW_COLUMNS["payments"]).alias("raw")
    rows = winners.withColumn("bucket", payment_bucket(buckets))
    # cleaned after the shuffle, which then moves each payment once and not both as raw text and cleaned
    clean = lambda dealt, part: silver.clean_payment_columns(dealt, raw, F.col("bucket"), part)
    store.write(rows, *SILVER, inputs=MERGED, partition_by="bucket", replace=changed, notes={"buckets": buckets}, finish=clean)


def batch_buckets(batch_raw: DataFrame, buckets: int) -> list[int]:
    """The buckets a batch of payments touches (at most `buckets` small integers)."""
    return sorted(r[0] for r in batch_raw.select(payment_bucket(buckets).alias("b")).distinct().collect())


def silver_rows_for(store: TableStore, ids: DataFrame, mostly_new: bool = False) -> DataFrame:
    """Stored silver rows of the given payment_ids, reading only the buckets that can hold them.

    Say so if the table has few of the ids, as before an upsert: its rows then needn't be shuffled.
    """
    if not store.is_complete(*SILVER):
        return read_silver(store)
    buckets = store.state(*SILVER).get("buckets")  # none after a full refresh
    parts = batch_buckets(ids, buckets) if buckets else None
    rows = store.read(*SILVER, parts=parts).select(*silver.SILVER_PAYMENT_COLUMNS)
    return with_ids(rows, common_ids(store, rows, ids) if mostly_new else ids)


def read_silver(store: TableStore) -> DataFrame:
    """The stored silver payments without the bucket column, in silver column order."""
    if not store.is_complete(*SILVER):
        return store.spark.createDataFrame([], silver_schema(store))
    return store.read(*SILVER).select(*silver.SILVER_PAYMENT_COLUMNS)


def compact_payments(store: TableStore, target_bytes: int = 128 << 20, keep_seconds: float = 3600) -> DataFrame:
    """Merge the small files of the stored silver payments and say what that did, in one row.

    ``rows_changed`` compares the rows stored before and after. Files that this run wrote and replaced more than `keep_seconds` ago are
    removed; newer ones stay for readers that began earlier.
    """
    before, files = read_silver(store), store.data_files(*SILVER)
    store.compact(*SILVER, target_bytes)
    after, now = read_silver(store), store.data_files(*SILVER)
    changed = before.exceptAll(after).unionByName(after.exceptAll(before)).count()
    store.remove_replaced(keep_seconds)
    current = store.state(*SILVER)
    row = (current["rows"], changed, len(files), len(now), sum(now), len(current.get("parts", [1])))
    return store.spark.createDataFrame([row], "row_count long, rows_changed long, files_before long, files_after long, bytes_after long, parts long")


def silver_schema(store: TableStore):
    empty = store.spark.createDataFrame([], ",".join(f"{c} string" for c in RAW_COLUMNS["payments"]))
    return silver.silver_payments(empty).schema


# -- daily summary refreshed day by day -------------------------------------------------------

SUMMARY = ("mart", "daily_payment_summary")


def _fact_rows(silver_payments: DataFrame, dims: dict[str, DataFrame], store: TableStore) -> DataFrame:
    return star.fct_payments(silver_payments, dims["dim_user"], dims["dim_merchant"], dims["dim_currency"], store)


def build_dims(store: TableStore, raw_users: DataFrame, raw_merchants: DataFrame, raw_currencies: DataFrame) -> dict[str, DataFrame]:
    """Store the user, merchant and currency dimensions (unchanged by payment batches)."""
    return {
        "dim_user": store.write(star.dim_user(silver.silver_users(raw_users), store), "gold", "dim_user"),
        "dim_merchant": store.write(star.dim_merchant(silver.silver_merchants(raw_merchants), store), "gold", "dim_merchant"),
        "dim_currency": store.write(star.dim_currency(silver.silver_currencies(raw_currencies), store), "gold", "dim_currency"),
    }


def read_summary(store: TableStore) -> DataFrame:
    """The stored daily summary."""
    return store.read(*SUMMARY)


def load_payment_days(store: TableStore, batch_raw: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Bring silver, fact and the daily summary up to date with a batch of raw payments.

    Only summary days in which a payment is added, removed or changed are
    recomputed and replaced (the NULL day included); a batch that changes
    nothing rewrites nothing. The fact is renumbered in full, because its dense
    key shifts when payments are added. Returns the stored summary.
    """
    if not store.is_complete(*SILVER) and not store.is_complete(*SUMMARY):  # the first load has nothing to compare with
        fact = store.write(_fact_rows(merge_payments(store, batch_raw), dims, store), "gold", "fct_payments")
        store.write(marts.daily_payment_summary(fact), *SUMMARY, partition_by="date_day")
        return read_summary(store)
    ids = store.stage(batch_raw.select("payment_id").distinct(), "batch-ids")
    old = store.stage(silver_rows_for(store, ids, mostly_new=True), "old-rows")
    payments = merge_payments(store, batch_raw)
    new = store.stage(silver_rows_for(store, ids), "new-rows")
    changed = old.exceptAll(new).unionByName(new.exceptAll(old))
    days = [r.day for r in changed.select(F.to_date("created_at").alias("day")).distinct().collect()]  # one for each calendar day
    if days or not store.is_complete(*SUMMARY):
        fact = store.write(_fact_rows(payments, dims, store), "gold", "fct_payments")
        rows = fact.withColumn("_day", F.to_date("created_at")).where(among("_day", days)).drop("_day")
        store.write(marts.daily_payment_summary(rows), *SUMMARY, partition_by="date_day", replace=days)
    return read_summary(store)


# -- fact partitioned by month ----------------------------------------------------------------

FACT_BY_MONTH = ("gold", "fct_payments_by_month")


def month_of(ts: str = "created_at") -> F.Column:
    return F.date_format(ts, "yyyy-MM")


def write_fact_by_month(store: TableStore, fct: DataFrame, months: list | None = None) -> DataFrame:
    """Store the fact partitioned by created month (text, None without a created time).

    With `months`, only these partitions are replaced; the files of all others stay.
    """
    rows = fct.withColumn("month", month_of())
    if months is not None:
        rows = rows.where(among("month", months))
    return store.write(rows, *FACT_BY_MONTH, partition_by="month", replace=months)


def refresh_fact_by_month(store: TableStore, fct: DataFrame) -> DataFrame:
    """Bring the stored month partitions up to date, replacing only months whose rows differ from the fact's."""
    if not store.is_complete(*FACT_BY_MONTH):
        return write_fact_by_month(store, fct)

    def digests(rows: DataFrame) -> DataFrame:
        total = F.sum(F.xxhash64(*fct.columns).cast("decimal(38,0)"))
        return rows.groupBy("month").agg(F.count("*").alias("n"), total.alias("digest"))

    new, old = digests(fct.withColumn("month", month_of())), digests(store.read(*FACT_BY_MONTH))
    months = [r.month for r in new.exceptAll(old).unionByName(old.exceptAll(new)).select("month").distinct().collect()]
    return write_fact_by_month(store, fct, months) if months else store.read(*FACT_BY_MONTH)


def month_partition_report(fact_by_month: DataFrame) -> DataFrame:
    """One row per month partition: payments and success GMV (0.00 when there is none)."""
    return fact_by_month.groupBy("month").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(M.money_sum(F.sum(F.when(F.col("status") == M.SUCCESS, F.col("amount_usd")))), F.lit(0).cast(M.MONEY_SUM)).alias("gmv_usd"),
    )


# -- user history as dated versions (type 2) ----------------------------------------------------

HISTORY_COLUMNS = ["user_id", "country_code", "vip_level", "valid_from", "valid_to", "is_current", "version"]


def empty_user_history(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "user_id string, country_code string, vip_level int, valid_from date, valid_to date, is_current boolean, version int"
    )


def scd2_merge(history: DataFrame, snapshot: DataFrame, as_of) -> DataFrame:
    """Apply a snapshot of users (one row per user_id) taken on date `as_of` to their version history.

    A user whose tracked attributes (country_code, vip_level) changed gets
    the current version closed at `as_of` and a new current version from
    `as_of`; a new user gets a first version; unchanged users and users
    missing from the snapshot keep their versions. Closed versions are never
    rewritten, so the history of every user is kept. Only current versions
    meet the snapshot, in one shuffle join on user_id.
    """
    day = F.lit(as_of).cast("date")
    closed = history.where(~F.col("is_current"))
    current = history.where(F.col("is_current"))
    snap = snapshot.select(
        "user_id",
        F.col("country_code").alias("_new_country"),
        F.col("vip_level").alias("_new_vip"),
        F.lit(True).alias("_in_snapshot"),
    )
    joined = current.join(snap, "user_id", "full_outer")
    has_old = F.col("version").isNotNull()
    has_new = F.col("_in_snapshot").isNotNull()
    changed = has_old & has_new & (
        ~F.col("country_code").eqNullSafe(F.col("_new_country")) | ~F.col("vip_level").eqNullSafe(F.col("_new_vip"))
    )
    kept_or_closed = joined.where(has_old).select(
        "user_id",
        "country_code",
        "vip_level",
        "valid_from",
        F.when(changed, day).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(changed, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "version",
    )
    opened = joined.where(changed | (~has_old & has_new)).select(
        "user_id",
        F.col("_new_country").alias("country_code"),
        F.col("_new_vip").alias("vip_level"),
        day.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
        (F.coalesce(F.col("version"), F.lit(0)) + 1).cast("int").alias("version"),
    )
    return closed.select(*HISTORY_COLUMNS).unionByName(kept_or_closed).unionByName(opened)
