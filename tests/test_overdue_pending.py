"""Alerts for payments that stay pending, raised and withdrawn once each."""

import pytest

from ledgerhouse.sources.raw import RAW_COLUMNS
from ledgerhouse.sources.store import TableStore
from ledgerhouse.streaming import overdue


def arrive(spark, folder, rows):
    """Made-up raw payments (id, status, time) as one more file."""
    rows = [(i, "O1", "U1", "M1", "DE", "EUR", "1.00", status, "card", created, None) for i, status, created in rows]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS["payments"])).coalesce(1).write.mode("append").parquet(folder)


def events(store):
    return sorted((r.payment_id, r.event) for r in store.read(*overdue.LOG).collect())


def test_alerts_follow_the_stream(spark, scratch, monkeypatch):
    folder, store = f"{scratch}/in", TableStore(spark, f"{scratch}/out")
    run = lambda: sorted(r[0] for r in overdue.maintain_overdue_alerts(spark, folder, store.root, f"{scratch}/progress").collect())
    arrive(spark, folder, [
        ("late", "pending", "2026-06-01 10:00:00"), ("late", " PENDING", "2026-06-01 12:00:00"), ("undated", "pending", None),
        ("settled", "success", "2026-06-01 10:00:00"), ("edge", "pending", "2026-06-02 10:00:00"), ("clock", "failed", "2026-06-03 10:00:00"),
    ])
    assert run() == ["late"]
    assert run() == ["late"]
    assert events(store) == [("late", "raised")]

    # a settled payment stays settled, a late one is settled, and time moves on for one that isn't touched
    arrive(spark, folder, [("settled", "pending", "2026-05-01 10:00:00"), ("late", "refund", None), ("clock2", "success", "2026-06-03 10:00:01")])
    replace = overdue._replace_changed
    monkeypatch.setattr(overdue, "_replace_changed", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.setattr(overdue, "_replace_changed", replace)
    assert run() == ["edge"]
    assert events(store) == [("edge", "raised"), ("late", "raised"), ("late", "withdrawn")]


def test_a_repeated_batch_changes_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    rows = [("a", "pending", "2026-06-01 10:00:00"), ("b", "success", "2026-06-09 10:00:00")]
    arrive(spark, f"{scratch}/in", rows)
    states = overdue.payment_states(spark.read.parquet(f"{scratch}/in"))
    for _ in range(2):
        overdue._apply(store, states, "batch", overdue.dt.timedelta(hours=24))
        assert events(store) == [("a", "raised")]
        assert [r.payment_id for r in store.read(*overdue.OPEN).where("overdue").collect()] == ["a"]
