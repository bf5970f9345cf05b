"""Incremental and streaming maintenance end equal to a full rebuild, in any order and after replays."""

import os

import pytest
from pyspark.sql import functions as F

from duckdb_compare import assert_same_rows
from ledgerhouse.functions.parsing import parse_timestamp
from ledgerhouse.plans import incremental, silver
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.sources.raw import RAW_COLUMNS, read_raw_tables
from ledgerhouse.sources.store import TableStore


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows_of(df):
    return df.columns, [tuple(r) for r in df.collect()]


def same(a, b):
    ca, ra = rows_of(a)
    cb, rb = rows_of(b)
    assert_same_rows(ca, ra, cb, rb)


def test_merge_in_any_order_equals_full_silver(spark, source, scratch):
    raw = read_raw_tables(spark, source)["payments"]
    early = F.coalesce(parse_timestamp("created_at") < F.lit("2026-07-16 00:00:00").cast("timestamp_ntz"), F.lit(False))
    full = silver.silver_payments(raw)

    forward = TableStore(spark, os.path.join(scratch, "forward"))
    incremental.merge_payments(forward, raw.where(early))
    incremental.merge_payments(forward, raw.where(~early))
    same(incremental.read_silver(forward), full)

    backward = TableStore(spark, os.path.join(scratch, "backward"))
    incremental.merge_payments(backward, raw.where(~early))
    incremental.merge_payments(backward, raw.where(early))
    incremental.merge_payments(backward, raw.where(early))  # a replayed batch changes nothing
    same(incremental.read_silver(backward), full)


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_new_payments_leave_stored_files_in_place(spark, source, scratch):
    raw = read_raw_tables(spark, source)["payments"]
    late = F.pmod(F.xxhash64("payment_id"), F.lit(3)) == 0
    store = TableStore(spark, scratch)
    incremental.merge_payments(store, raw.where(~late))
    before, folders = _files(scratch), store.state("silver", "silver_payments")["parts"]
    merged = incremental.merge_payments(store, raw.where(late))
    now = store.state("silver", "silver_payments")["parts"]
    assert all(now[b][: len(pieces)] == pieces for b, pieces in folders.items())
    assert before.items() <= _files(scratch).items()
    same(merged, silver.silver_payments(raw))


def test_a_stop_before_publishing_loses_nothing(spark, source, scratch, monkeypatch):
    raw = read_raw_tables(spark, source)["payments"]
    late = F.col("payment_id").endswith("3")
    store = TableStore(spark, scratch)
    incremental.merge_payments(store, raw.where(~late))
    stored = incremental.read_silver(store).count()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(store, "_publish", stop)
        with pytest.raises(RuntimeError):
            incremental.merge_payments(store, raw.where(late))
    assert incremental.read_silver(store).count() == stored
    same(incremental.merge_payments(store, raw.where(late)), silver.silver_payments(raw))


def test_a_changed_payment_rewrites_its_bucket(spark, scratch):
    cols = ", ".join(f"{c} string" for c in RAW_COLUMNS["payments"])
    store = TableStore(spark, scratch)
    row = lambda id, amount, status, day: (id, "O", "U", "M", "US", "USD", amount, status, "card", f"{day} 00:00:00", None)
    first = [row("A", "1.00", "success", "2024-01-02"), row("B", "5.00", "success", "2024-01-02")]
    incremental.merge_payments(store, spark.createDataFrame(first, cols))
    untouched = {b: p for b, p in store.state("silver", "silver_payments")["parts"].items()}
    out = incremental.merge_payments(store, spark.createDataFrame([row("A", "2.00", "failed", "2024-01-01")], cols)).collect()
    assert sorted((r.payment_id, r.status, str(r.amount)) for r in out) == [("A", "failed", "2.00"), ("B", "success", "5.00")]
    now = store.state("silver", "silver_payments")["parts"]
    assert len(now) == 2 and sum(now[b] == untouched[b] for b in now) == 1


def test_late_day_refresh_equals_full_summary(spark, source, scratch):
    raw = read_raw_tables(spark, source)
    pays = raw["payments"]
    late = F.coalesce(
        F.col("payment_id").endswith("7") | (parse_timestamp("created_at") < F.lit("2026-06-01 00:00:00").cast("timestamp_ntz")),
        F.lit(False),
    )
    store = TableStore(spark, scratch)
    dims = incremental.build_dims(store, raw["users"], raw["merchants"], raw["currencies"])
    incremental.load_payment_days(store, pays.where(~late), dims)
    before = store.state(*incremental.SUMMARY)["parts"]
    after = incremental.load_payment_days(store, pays.where(late), dims)
    wh = Warehouse(spark, source, os.path.join(scratch, "full"))
    same(after, wh.daily_payment_summary())
    late_days = {r.d for r in pays.where(late).select(F.to_date(parse_timestamp("created_at")).alias("d")).distinct().collect()}
    now = store.state(*incremental.SUMMARY)["parts"]
    untouched = [d for d in before if d not in {str(x or "none") for x in late_days}]
    assert untouched and all(now[d] == before[d] for d in untouched)
    losing = pays.where(late).limit(50).withColumn("created_at", F.lit("2030-01-01 00:00:00"))  # made up: copies that came later
    incremental.load_payment_days(store, losing, dims)
    assert store.state(*incremental.SUMMARY)["parts"] == now


def staged(root: str) -> set[str]:
    """What the intermediate results under `root` were for."""
    return {name.rpartition("-")[0] for name in os.listdir(os.path.join(root, "_staging"))}


def test_the_first_load_of_days_compares_nothing(spark, source, scratch):
    raw = read_raw_tables(spark, source)
    store = TableStore(spark, scratch)
    dims = incremental.build_dims(store, raw["users"], raw["merchants"], raw["currencies"])
    first = incremental.load_payment_days(store, raw["payments"].limit(200), dims)
    assert first.agg(F.sum("total_payments")).first()[0] >= 190
    assert not staged(scratch) & {"batch-ids", "old-rows", "new-rows"}


def test_month_partitions_replace_one_month(spark, source, scratch):
    wh = Warehouse(spark, source, os.path.join(scratch, "wh"))
    fct = wh.fct_payments()
    store = TableStore(spark, os.path.join(scratch, "months"))
    cols, first = rows_of(incremental.month_partition_report(incremental.write_fact_by_month(store, fct)))
    before = store.state(*incremental.FACT_BY_MONTH)["parts"]
    again = incremental.month_partition_report(incremental.write_fact_by_month(store, fct, ["2026-07", None]))
    assert_same_rows(cols, first, *rows_of(again))
    now = store.state(*incremental.FACT_BY_MONTH)["parts"]
    assert {m for m in now if now[m] != before[m]} == {"2026-07", "none"} & set(now)
    changed = fct.withColumn("amount", F.when(F.date_format("created_at", "yyyy-MM") == "2026-06", 0).otherwise(F.col("amount")).cast("decimal(18,2)"))
    incremental.refresh_fact_by_month(store, changed)
    after = store.state(*incremental.FACT_BY_MONTH)["parts"]
    assert {m for m in after if after[m] != now[m]} == {"2026-06"}
    incremental.refresh_fact_by_month(store, fct)
    assert len(first) >= 3
    stored = store.read(*incremental.FACT_BY_MONTH).drop("month")
    same(stored, fct)


def test_scd2_keeps_history(spark):
    hist = incremental.empty_user_history(spark)
    snap1 = spark.createDataFrame([("U1", "DE", 0), ("U2", "US", 1)], "user_id string, country_code string, vip_level int")
    snap2 = spark.createDataFrame([("U1", "DE", 2), ("U2", "US", 1), ("U3", "FR", 0)], "user_id string, country_code string, vip_level int")
    hist = incremental.scd2_merge(hist, snap1, "2024-01-01")
    hist = incremental.scd2_merge(hist, snap2, "2024-02-01")
    got = sorted((r.user_id, r.vip_level, str(r.valid_from), str(r.valid_to), r.is_current, r.version) for r in hist.collect())
    assert got == [
        ("U1", 0, "2024-01-01", "2024-02-01", False, 1),
        ("U1", 2, "2024-02-01", "None", True, 2),
        ("U2", 1, "2024-01-01", "None", True, 1),
        ("U3", 0, "2024-02-01", "None", True, 1),
    ]


def _arrive(spark, source, folder, part):
    raw = read_raw_tables(spark, source)["payments"]
    file_no = F.pmod(F.xxhash64(*RAW_COLUMNS["payments"]), F.lit(4))
    rows = raw.withColumn("_f", file_no).where((F.col("_f") >= part * 2) & (F.col("_f") < part * 2 + 2))
    rows.repartition(2, "_f").drop("_f").write.mode("append").parquet(folder)
