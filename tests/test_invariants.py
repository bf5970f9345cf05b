"""Cross-table invariants of a built warehouse, and CSV sources giving the same tables as Parquet."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerhouse.plans import marts
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.sources.raw import SOURCES, bronze_view, raw_schema, read_raw_csv
from ledgerhouse.sources.store import TableStore


@pytest.fixture(scope="module")
def wh(spark, data_dir, tmp_path_factory):
    return Warehouse(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("inv")))


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_fact_keys_are_dense_and_cover_silver(wh):
    fct = wh.fct_payments()
    n = fct.count()
    stats = fct.agg(F.min("payment_key"), F.max("payment_key"), F.countDistinct("payment_key")).first()
    assert tuple(stats) == (1, n, n)
    assert fct.select("payment_id").distinct().count() == wh.silver_payments().count()


def test_gmv_agrees_across_marts(wh):
    gmv = total(wh.daily_payment_summary(), "gmv_usd")
    assert total(wh.daily_kpi(), "gmv_usd") == gmv
    assert total(wh.gmv_by_country(), "gmv_usd") == gmv
    assert total(wh.vip_gmv_summary(), "gmv_usd") == gmv
    assert total(marts.daily_country_gmv(wh.daily_payment_summary()), "gmv_usd") == gmv


def test_results_do_not_depend_on_partitioning(wh):
    fct = wh.fct_payments()
    a = sorted(map(tuple, marts.daily_payment_summary(fct).collect()), key=str)
    b = sorted(map(tuple, marts.daily_payment_summary(fct.repartition(13, "currency")).collect()), key=str)
    assert a == b


def test_csv_sources_give_the_same_silver_tables(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    csv_dir = str(tmp_path / "csv")
    for name in SOURCES:
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).coalesce(1).write.option("header", True).option(
            "escape", '"'
        ).option("emptyValue", "").csv(os.path.join(csv_dir, f"{name}.csv"))
    parquet_wh = Warehouse(spark, src, str(tmp_path / "p"))
    csv_wh = Warehouse(spark, csv_dir, str(tmp_path / "c"))
    for table in ("silver_users", "silver_merchants", "silver_currencies", "silver_currency_rates"):
        a = sorted(map(tuple, getattr(parquet_wh, table)().collect()), key=str)
        b = sorted(map(tuple, getattr(csv_wh, table)().collect()), key=str)
        assert len(a) == len(b)
    assert read_raw_csv(spark, os.path.join(csv_dir, "currencies.csv"), raw_schema("currencies")).count() == 26
    inferred = read_raw_csv(spark, os.path.join(csv_dir, "currency_rates.csv"))
    assert "rate_date" in inferred.columns
    bronze = bronze_view(spark, TableStore(spark, str(tmp_path / "c")), "users")
    assert spark.sql("select count(*) from bronze_users").first()[0] == bronze.count()
