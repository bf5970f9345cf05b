"""Loading payments into a refreshed warehouse gives the tables of a full refresh over all payments."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerhouse.plans import incremental, updates
from ledgerhouse.plans.warehouse import refresh_warehouse
from ledgerhouse.sources.raw import read_raw_tables
from ledgerhouse.sources.store import TableStore

TABLES = [("silver", "silver_payments"), ("gold", "dim_date"), ("gold", "fct_payments"), *(("mart", n) for n in updates.MART_TABLES)]


def _rows(store, table):
    found = incremental.read_silver(store) if table == incremental.SILVER else store.read(*table)
    return sorted((tuple(r) for r in found.select(*sorted(found.columns)).collect()), key=repr)


@pytest.fixture()
def refreshed(spark, data_dir, scratch):
    """Two thirds of the payments in a refreshed warehouse, the other third, and a warehouse of all."""
    source = os.path.join(data_dir, "sf0.001")
    raw = read_raw_tables(spark, source)
    late = F.pmod(F.xxhash64(*raw["payments"].columns), F.lit(3)) == 0  # copies of one payment part, too
    for name, table in raw.items():
        (table.where(~late) if name == "payments" else table).write.parquet(f"{scratch}/source/{name}.parquet")
    refresh_warehouse(spark, f"{scratch}/source", f"{scratch}/loaded", run_checks=False)
    refresh_warehouse(spark, source, f"{scratch}/whole", run_checks=False)
    return f"{scratch}/loaded", raw["payments"].where(late), TableStore(spark, f"{scratch}/whole")


def test_loads_equal_a_full_refresh(spark, refreshed, monkeypatch):
    root, batch, whole = refreshed
    store = TableStore(spark, root)
    first = F.col("payment_id") < "PAY00000001000"
    old = {t: _rows(store, t) for t in TABLES}
    report = {r.table_name: r for r in updates.load_payments(spark, root, batch.where(first)).collect()}
    new = {t: _rows(store, t) for t in TABLES}
    for table in TABLES:
        r = report[table[1]]
        assert r.row_count == len(new[table]) == len(old[table]) + r.rows_added - r.rows_removed
        if table[1] != "fct_payments":  # whose keys shift
            assert r.rows_added == len(set(new[table]) - set(old[table]))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:  # the second load stops once silver is merged
        m.setattr(updates, "_replace_fact_rows", stop)
        with pytest.raises(KeyboardInterrupt):
            updates.load_payments(spark, root, batch.where(~first))
    updates.load_payments(spark, root, batch.where(~first))
    for table in TABLES:
        assert _rows(store, table) == _rows(whole, table), table

    records = [store.state(*t) for t in TABLES]
    again = updates.load_payments(spark, root, batch.where(first)).collect()
    assert all((r.rows_added, r.rows_removed) == (0, 0) for r in again)
    assert records == [store.state(*t) for t in TABLES]  # not a file was written anew
