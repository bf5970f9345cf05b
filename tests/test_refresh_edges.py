"""Refresh edge cases: empty payments, a missing source file, and resuming a refresh stopped mid-write."""

import json
import os
import shutil


from ledgerhouse.plans import quality
from ledgerhouse.plans.warehouse import Warehouse, refresh_warehouse
from ledgerhouse.sources.raw import RAW_COLUMNS, load_bronze
from ledgerhouse.sources.store import TableStore

USERS = [("U1", "DE", "1", "2023-01-01 00:00:00", "1")]
MERCHANTS = [("M1", "Shop", "retail", "DE", "2023-01-01 00:00:00", "1")]
CURRENCIES = [("USD", "US dollar", "1.000000", "fixed_latest")]
RATES = [("USD", "2024-01-02", "1.000000")]


def write_sources(spark, folder, payments):
    for name, rows in [
        ("payments", payments),
        ("users", USERS),
        ("merchants", MERCHANTS),
        ("currencies", CURRENCIES),
        ("currency_rates", RATES),
    ]:
        cols = ", ".join(f"{c} string" for c in RAW_COLUMNS[name])
        spark.createDataFrame(rows, cols).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_empty_payments(spark, tmp_path):
    src = str(tmp_path / "src")
    write_sources(spark, src, [])
    wh = Warehouse(spark, src, str(tmp_path / "wh"))
    assert wh.dim_date().count() == 0
    assert wh.currency_rate_impact().count() == 0
    assert wh.fct_payments().count() == 0
    audit = wh.data_quality_audit().collect()
    assert len(audit) == 1
    assert tuple(audit[0]) == (0, 0, 0, 0, 0, 0, 0, None, None)
    assert quality.quality_report(wh.checked_tables()).count() == 52


def test_missing_source_file_keeps_the_earlier_raw_table(spark, tmp_path):
    src = str(tmp_path / "src")
    write_sources(spark, src, [("P1", "O", "U1", "M1", "DE", "USD", "1.00", "success", "card", "2024-01-02 00:00:00", None)])
    store = TableStore(spark, str(tmp_path / "wh"))
    first = {r.table_name: (r.status, r.row_count) for r in load_bronze(spark, src, store).collect()}
    assert first["raw_payments"] == ("loaded", 1) and len(first) == 5
    only_rates = str(tmp_path / "partial")
    os.makedirs(only_rates)
    shutil.copytree(os.path.join(src, "currency_rates.parquet"), os.path.join(only_rates, "currency_rates.parquet"))
    second = {r.table_name: (r.status, r.row_count) for r in load_bronze(spark, only_rates, store).collect()}
    assert second["raw_payments"] == ("skipped", 1)
    assert second["raw_currency_rates"] == ("loaded", 1)
    fresh = TableStore(spark, str(tmp_path / "fresh"))
    third = {r.table_name: (r.status, r.row_count) for r in load_bronze(spark, only_rates, fresh).collect()}
    assert third["raw_users"] == ("skipped", None)


def test_resume_after_a_stop_in_the_middle_of_the_fact(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    whole = sorted(tuple(r) for r in refresh_warehouse(spark, source, str(tmp_path / "whole")).collect())

    root = str(tmp_path / "stopped")
    wh = Warehouse(spark, source, root, rebuild=True)
    for name in ("payments", "users", "merchants", "currencies", "currency_rates"):
        wh.raw(name)
    wh.silver_payments()
    wh.dim_user()
    # The stop: the fact folder holds a few rows and its record still says it is being written.
    wh.store.write_text(f"{root}/_state/gold.fct_payments.json", json.dumps({"state": "building", "inputs": wh.inputs}))
    wh.silver_payments().limit(3).write.mode("overwrite").parquet(wh.store.location("gold", "fct_payments"))

    resumed = sorted(tuple(r) for r in refresh_warehouse(spark, source, root, resume=True).collect())
    assert resumed == whole
    again = sorted(tuple(r) for r in refresh_warehouse(spark, source, root, resume=True).collect())
    assert again == whole
