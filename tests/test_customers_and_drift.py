"""Profiles as of the payment, active users from daily sketches, and drift between deliveries."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from duckdb_compare import assert_same_rows, duck_rows
from ledgerhouse import jobs
from ledgerhouse.operators.asof import latest_state
from ledgerhouse.plans import activity, drift
from ledgerhouse.plans import sql_statements as S
from ledgerhouse.sources.store import TableStore

START = dt.datetime(2026, 6, 1)


@pytest.mark.parametrize("job,sql", [("vip_gmv_at_payment_time", S.VIP_GMV_AT_PAYMENT_TIME_SQL), ("user_versions", S.USER_VERSIONS_SQL)])
def test_equals_sql(spark, data_dir, job, sql):
    source = os.path.join(data_dir, "sf0.001")
    found = getattr(jobs, job)(spark, source)
    assert_same_rows(found.columns, [tuple(r) for r in found.collect()], *duck_rows(source, sql))


def test_latest_state_equals_a_plain_search(spark):
    rng = random.Random(1)
    hour = lambda: START + dt.timedelta(hours=rng.randrange(24 * 12))
    states = {(rng.choice("abc"), hour()): rng.choice([None, 1, 2, 3]) for _ in range(60)}
    events = [(rng.choice(["a", "a", "a", "b", "z", None]), rng.choice([None, hour(), hour(), hour()]), i) for i in range(400)]
    found = latest_state(
        spark.createDataFrame(events, "key string, at timestamp_ntz, state_id int"),
        spark.createDataFrame([(k, t, v) for (k, t), v in states.items()] + [("a", None, 9)], "key string, since timestamp_ntz, value int"),
        "key", "at", "since",
    )
    expected = []
    for key, at, i in events:
        known = [(t, v) for (k, t), v in states.items() if at and k == key and t <= at]
        expected.append((key, at, i, (max(known, key=lambda s: s[0])[1],) if known else None))
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[2]) == expected


def test_active_users_of_any_range(spark):
    rng = random.Random(2)
    paid = [(f"U{rng.randrange(3000)}", START + dt.timedelta(days=rng.choice([0, 1, 2, 9]))) for _ in range(9000)] + [("U1", None), (None, START)]
    sketches = activity.daily_user_sketches(spark.createDataFrame(paid, "user_id string, created_at timestamp_ntz"))
    day = lambda n: (START + dt.timedelta(days=n)).date()
    ranges = [(day(a), day(b)) for a, b in [(0, 0), (0, 9), (1, 2), (3, 8), (-5, 0), (5, 4)]]
    found = activity.active_users(sketches, spark.createDataFrame(ranges * 2, "first_day date, last_day date")).collect()
    assert len(found) == len(ranges)
    for r in found:
        exact = len({u for u, t in paid if u and t and r.first_day <= t.date() <= r.last_day})
        assert abs(r.active_users - exact) <= 0.05 * exact


def test_rolling_active_users(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    paid = [(r.user_id, r.created_at.date()) for r in jobs.silver_payments(spark, source).where("created_at is not null").collect()]
    rows = jobs.active_users_rolling(spark, source).collect()
    assert {r.date_day for r in rows} == {r.date_day for r in jobs.dim_date(spark, source).collect()}
    for r in rows:
        for span in (1, 7, 30):
            exact = len({u for u, d in paid if r.date_day - dt.timedelta(days=span) < d <= r.date_day})
            assert abs(r[f"users_{span}d"] - exact) <= 0.05 * exact


def plain_drift(rows):
    """Distances between the amounts and the statuses of two lists of (amount, status)."""
    amounts, shares = [sorted(a for a, _ in part if a is not None) for part in rows], [[s for _, s in part] for part in rows]
    upto = lambda values, x: sum(v <= x for v in values) / len(values)
    gap = max(abs(upto(amounts[0], x) - upto(amounts[1], x)) for x in amounts[0] + amounts[1]) if all(amounts) else None
    return gap, sum(abs(shares[0].count(s) / len(shares[0]) - shares[1].count(s) / len(shares[1])) for s in {*shares[0], *shares[1]}) / 2


def test_drift_between_deliveries(spark, scratch):
    rng = random.Random(3)
    deliveries = {
        day: [(None if rng.random() < missing else round(rng.choice([5.0, rng.lognormvariate(3, 1)]) * factor, 2), rng.choice(statuses)) for _ in range(size)]
        for day, size, factor, missing, statuses in [
            ("2026-06-01", 3000, 1, 0, ["success", "failed"]),
            ("2026-06-08", 2000, 1, 0.1, ["success", "failed"]),
            ("2026-06-22", 2500, 1.5, 0, ["success", "success", None, "failed"]),
            ("2026-06-29", 5, 1, 1, ["pending"]),
        ]
    }
    currencies = spark.createDataFrame([("USD", "0.5"), ("USD", "1")], "currency_code string, rate string").select("currency_code", F.col("rate").cast("decimal(18,6)").alias("to_usd_rate"))
    store = TableStore(spark, scratch)
    for day, rows in deliveries.items():  # one by one, the second one twice
        frame = spark.createDataFrame([(day, a, s, "DE", "card") for a, s in rows], "delivery string, a double, status string, country_code string, payment_method string")
        frame = frame.select("*", F.col("delivery").cast("date").alias("d"), F.col("a").cast("decimal(18,2)").alias("amount"), F.lit("USD").alias("currency")).drop("delivery", "a").withColumnRenamed("d", "delivery")
        for _ in range(2 if day == "2026-06-08" else 1):
            profiles = drift.record_deliveries(store, frame, currencies)
    found = {(str(r.delivery), r.column_name): r for r in drift.drift_report(profiles).collect()}
    days = list(deliveries)
    assert len(found) == 3 * 5
    for before, day in zip(days, days[1:]):
        amount, status = plain_drift([deliveries[before], deliveries[day]])
        got = found[day, "amount_usd"]
        assert got.payments == len(deliveries[day])
        assert got.distance is None if amount is None else abs(got.distance - amount) < 0.01
        assert found[day, "status"].distance == pytest.approx(status)
        assert found[day, "currency"].distance == 0 and not found[day, "currency"].drifted
    assert [found[d, "amount_usd"].drifted for d in days[1:]] == [False, True, False]


def test_weekly_drift_job(spark, data_dir):
    rows = jobs.delivery_drift_report(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert {r.delivery.weekday() for r in rows} == {0} and {r.column_name for r in rows} == {"amount_usd", *drift.CATEGORIES}
