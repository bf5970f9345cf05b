"""Compaction of stored payments, comparison of two warehouses, and features from earlier payments."""

import os

from pyspark.sql import functions as F

from duckdb_compare import assert_same_rows, duck_rows
from ledgerhouse import jobs
from ledgerhouse.plans import incremental, reconcile, silver
from ledgerhouse.plans import sql_statements as S
from ledgerhouse.sources.raw import read_raw_tables
from ledgerhouse.sources.store import TableStore


def test_compaction_keeps_rows_and_earlier_readers(spark, data_dir, scratch):
    raw = read_raw_tables(spark, os.path.join(data_dir, "sf0.001"))["payments"]
    store = TableStore(spark, scratch)
    for n in range(4):
        incremental.merge_payments(store, raw.where(F.crc32("payment_id") % 4 == n))
    reader = incremental.read_silver(store)  # planned before the compaction, run after it
    before, parts = store.data_files(*incremental.SILVER), len(store.state(*incremental.SILVER)["parts"])
    store.compact(*incremental.SILVER)
    after = store.data_files(*incremental.SILVER)
    assert len(before) > parts == len(after)
    expected = silver.silver_payments(raw)
    for rows in (reader, incremental.read_silver(store)):
        assert rows.exceptAll(expected).isEmpty() and expected.exceptAll(rows).isEmpty()

    record = store.state(*incremental.SILVER)
    store.compact(*incremental.SILVER)
    assert store.state(*incremental.SILVER) == record
    assert store.remove_replaced(3600) == 0 and store.remove_replaced(0) > 0 and store.remove_replaced(0) == 0
    assert incremental.read_silver(store).count() == expected.count()
    assert TableStore(spark, scratch).remove_replaced(0) == 0  # another run's folders stay
    # later batches go on from the compacted files
    incremental.merge_payments(store, raw.limit(5).withColumn("payment_id", F.concat(F.lit("N"), "payment_id")))
    assert incremental.read_silver(store).count() == expected.count() + raw.limit(5).select("payment_id").distinct().count()


def test_files_follow_the_wanted_size(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.range(60_000).select((F.col("id") % 3).alias("p"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    for n in range(3):
        store.write(rows, "a", "b", partition_by="p", replace=[] if n else None)
    target = sum(store.data_files("a", "b")) // 12
    store.compact("a", "b", target)
    after = store.data_files("a", "b")
    assert 3 < len(after) <= 3 + 2 * sum(after) / target
    assert store.read("a", "b").count() == 180_000


def test_two_warehouses(spark, data_dir, scratch):
    rows = silver.silver_payments(read_raw_tables(spark, os.path.join(data_dir, "sf0.001"))["payments"]).cache()
    ids = [r.payment_id for r in rows.where("created_at is not null").orderBy("payment_id").limit(6).collect()]
    undated = rows.where("created_at is null").first().payment_id
    other = rows.where(~F.col("payment_id").isin(ids[:2])).withColumns({
        "amount": F.when(F.col("payment_id") == ids[2], F.lit("0.01").cast("decimal(18,2)")).otherwise(F.col("amount")),
        "created_at": F.when(F.col("payment_id") == ids[3], F.lit("2030-01-01 00:00:00").cast("timestamp_ntz")).otherwise(F.col("created_at")),
        "currency": F.when(F.col("payment_id") == undated, F.lit(None)).otherwise(F.col("currency")),
        "status": F.when(F.col("payment_id") == undated, F.lit("Failed")).otherwise(F.col("status")),
    })
    a, b = TableStore(spark, f"{scratch}/a"), TableStore(spark, f"{scratch}/b")
    reconcile.store_for_comparison(a, rows.where(F.col("payment_id") != ids[4]))
    reconcile.store_for_comparison(b, other.repartition(3))
    expected = {ids[0]: ("only_a", []), ids[1]: ("only_a", []), ids[2]: ("changed", ["amount"]), ids[3]: ("changed", ["created_at"]), ids[4]: ("only_b", [])}
    expected[undated] = ("changed", ["currency", "status"])
    found = lambda x, y: {r.payment_id: (r.difference, r.changed_columns) for r in reconcile.differing_payments(x, y).collect()}
    assert found(a, b) == expected
    swap = {"only_a": "only_b", "only_b": "only_a", "changed": "changed"}
    assert found(b, a) == {i: (swap[d], c) for i, (d, c) in expected.items()}
    assert found(a, a) == {}


def test_history_features_equal_sql(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    found = jobs.payment_history_features(spark, source)
    assert_same_rows(found.columns, [tuple(r) for r in found.collect()], *duck_rows(source, S.PAYMENT_HISTORY_FEATURES_SQL))


def test_compaction_writes_each_file_in_a_task_of_its_own(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.range(4000).selectExpr("id", "sha2(string(id), 256) as text", "id % 2 as part")
    for _ in range(18):
        store.write(rows, "raw", "texts", partition_by="part", replace=[])
    store.compact("raw", "texts", sum(store.data_files("raw", "texts")) // 15)
    files = store.data_files("raw", "texts")
    assert len(files) == 14 and max(files) < 1.5 * min(files)
    assert store.read("raw", "texts").count() == 72000


def test_an_upsert_leaves_payments_that_no_copy_meets_in_place(spark, data_dir, scratch, monkeypatch):
    raw = read_raw_tables(spark, os.path.join(data_dir, "sf0.001"))["payments"]
    store, late = TableStore(spark, scratch), F.coalesce(F.col("created_at") < "2026-07", F.lit(False))
    incremental.merge_payments(store, raw.where(~late))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large for it
    written, write = [], store.write
    monkeypatch.setattr(store, "write", lambda df, *a, **b: written.append(df._jdf.queryExecution().toString()) or write(df, *a, **b))
    try:
        merged = incremental.merge_payments(store, raw.where(late))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(written) == 1 and "BroadcastHashJoin" in written[0] and "SortMergeJoin" not in written[0]
    expected = silver.silver_payments(raw)
    assert merged.exceptAll(expected).isEmpty() and expected.exceptAll(merged).isEmpty()
