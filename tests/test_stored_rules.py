"""Upserts on top of a full refresh, reuse of stored tables, delivered CSV files and days without a USD amount."""

import os

from pyspark.sql import functions as F

from ledgerhouse.functions import parsing
from ledgerhouse.plans import incremental, marts, silver
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.sources import raw
from ledgerhouse.sources.store import TableStore


def test_upsert_keeps_what_a_refresh_stored(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    Warehouse(spark, source, scratch).silver_payments()
    store = TableStore(spark, scratch)
    loaded = store.read("raw", "raw_payments")
    changed = loaded.orderBy("payment_id").limit(1).withColumn("created_at", F.lit("2020-01-01 00:00:00"))
    batch = spark.createDataFrame(changed.unionByName(changed.withColumn("payment_id", F.lit("PAYnew"))).collect(), loaded.schema)
    merged = incremental.merge_payments(store, batch)
    whole = silver.silver_payments(loaded.unionByName(batch)).select(merged.columns)
    assert merged.count() == whole.count() > 2000
    assert merged.exceptAll(whole).isEmpty()
    again = incremental.merge_payments(store, batch)
    assert again.exceptAll(whole).isEmpty() and again.count() == whole.count()


def test_new_rules_rebuild_stored_tables(spark, data_dir, monkeypatch):
    source = os.path.join(data_dir, "sf0.001")
    store = TableStore(spark, source)
    before = raw.source_fingerprint(store, source)
    assert raw.source_fingerprint(store, source) == before
    monkeypatch.setattr(raw, "RULES_VERSION", raw.RULES_VERSION + 1)
    assert raw.source_fingerprint(store, source) != before


def test_csv_columns_are_found_by_name(spark, tmp_path):
    path = tmp_path / "currencies.csv"
    path.write_text('currency_name,currency_code,extra,to_usd_rate\n"Euro ""E""\nof Europe",EUR,x,1.1\nYen,JPY,,\n')
    rows = raw.read_source(spark, str(path), "csv", "currencies").collect()
    assert [tuple(r) for r in rows] == [("EUR", 'Euro "E"\nof Europe', "1.1", None), ("JPY", "Yen", None, None)]


def test_a_closing_line_break_is_no_part_of_a_value(spark):
    row = spark.createDataFrame([("2024-01-02 03:04:05\n", "12.5\n")], "t string, n string")
    assert tuple(row.select(parsing.parse_timestamp("t"), parsing.parse_decimal("n", 18, 2)).first()) == (None, None)


def test_day_with_payments_but_no_usd_amount(spark):
    fact = spark.createDataFrame([("2024-01-01 08:00:00", "success", None)], "created_at string, status string, amount_usd decimal(18,2)")
    fact = fact.withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    days = spark.createDataFrame([("2024-01-01",), ("2024-01-02",)], "d string").select(F.col("d").cast("date").alias("date_day"))
    found = marts.daily_kpi_calendar(fact, days).orderBy("date_day").collect()
    assert found[0].gmv_usd is None and found[1].gmv_usd == 0
