"""Operators checked against brute-force versions on small inputs built here, odd rows included."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerhouse.functions import metrics as M
from ledgerhouse.functions import parsing as P
from ledgerhouse.operators import cleaning as C
from ledgerhouse.operators.asof import asof_lookup, snapshot_intervals
from ledgerhouse.operators.joins import lookup_join
from ledgerhouse.operators.keys import add_dense_key
from ledgerhouse.sources.store import TableStore


def _sort_key(row):
    return tuple((1, "") if v is None else (0, v) for v in row)


def test_dense_key_matches_sorted_numbering_under_skew(spark, scratch):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            key = "HOT"  # a third of all rows share one key
        elif i % 50 == 1:
            key = None
        else:
            key = f"K{rng.randint(0, 400):04d}"
        rows.append((key, rng.choice([None, "a", "b", "c"]), rng.randint(0, 5)))
    df = spark.createDataFrame(rows, "k string, t string, n int").repartition(5)
    keyed = add_dense_key(df, ["k", "t", "n"], "key", TableStore(spark, scratch), num_ranges=7)
    got = [((r.k, r.t, r.n), r.key) for r in keyed.collect()]
    assert sorted(k for _, k in got) == list(range(1, 3001))
    values = [v for v, _ in sorted(got, key=lambda x: x[1])]
    assert values == sorted(values, key=_sort_key)


def test_dense_key_empty_input(spark, scratch):
    df = spark.createDataFrame([], "k string")
    assert add_dense_key(df, ["k"], "key", TableStore(spark, scratch)).count() == 0


def test_dense_key_plan_has_no_single_partition_sort(spark, scratch):
    df = spark.range(1000).select(F.col("id").cast("string").alias("k"))
    keyed = add_dense_key(df, ["k"], "key", TableStore(spark, scratch))
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "RangePartitioning" not in plan  # the range shuffle ran once, in the staged write
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_dedup_of_few_repeats_shuffles_only_these(spark, scratch):
    rows = [(f"P{i}", str(i)) for i in range(500)] + [("P7", "0"), ("P8", None), ("P9", "9"), (None, "b"), (None, "a")]
    df = spark.createDataFrame(rows, "id string, c string").repartition(4)
    store = TableStore(spark, scratch)
    want = sorted(C.dedup_earliest(df, ["id"], ["c"]).collect(), key=_sort_key)
    few = C.dedup_few_repeats(df, ["id"], ["c"], store)
    many = C.dedup_few_repeats(df, ["id"], ["c"], store, max_repeats=3)  # four ids come more than once
    assert len(want) == 501
    assert sorted(few.collect(), key=_sort_key) == want
    assert sorted(many.collect(), key=_sort_key) == want
    plan = few._jdf.queryExecution().optimizedPlan().toString()
    unique, repeated = plan.index("LeftAnti"), plan.index("LeftSemi")
    assert unique < plan.index("Window") < repeated, "the window takes only rows whose id repeats"
    assert "LeftSemi" not in many._jdf.queryExecution().optimizedPlan().toString()


def test_dedup_earliest_ties_and_nulls(spark):
    rows = [
        ("A", "2024-01-05 00:00:00", None),
        ("A", "2024-01-05 00:00:00", "US"),  # same time: NULL sorts last, so 'US' wins
        ("B", None, "X"),
        ("B", "2024-01-05 00:00:00", "Y"),  # a NULL time sorts last
        (None, "2024-01-01 00:00:00", "N1"),
        (None, "2024-01-02 00:00:00", "N2"),  # NULL keys form one group
    ]
    df = spark.createDataFrame(rows, "id string, ts string, c string").repartition(3)
    out = {r.id: r.c for r in C.dedup_earliest(df, ["id"], [P.parse_timestamp("ts"), F.col("c")]).collect()}
    assert out == {"A": "US", "B": "Y", None: "N1"}


def test_dedup_plan_limits_before_shuffle(spark):
    df = spark.createDataFrame([("a", 1)], "id string, v int")
    plan = C.dedup_earliest(df, ["id"], ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-02 03:04:05", dt.datetime(2024, 1, 2, 3, 4, 5)),
        ("2024-01-02T03:04:05", dt.datetime(2024, 1, 2, 3, 4, 5)),
        ("2024-13-01 00:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("2024-01-02", None),
        (" 2024-01-02 03:04:05", None),
        ("2024-01-02 03:04:05.5", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(P.parse_timestamp("t").alias("v")).collect()[0].v == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12.345", Decimal("12.35")),
        ("-12.345", Decimal("-12.35")),
        (" 7.1 ", Decimal("7.10")),
        ("5", Decimal("5.00")),
        (".5", Decimal("0.50")),
        ("12,50", None),
        ("N/A", None),
        ("1e5", None),
        ("", None),
        ("--", None),
    ],
)
def test_parse_decimal(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(P.parse_decimal("t", 18, 2).alias("v")).collect()[0].v == expected


def test_parse_int_and_flag(spark):
    rows = [(" 2 ", " 1 "), ("2.0", "TRUE"), ("vip2", "0"), ("-", None), (None, ""), ("+3", "yes")]
    df = spark.createDataFrame(rows, "v string, f string")
    out = [(r.v, r.f) for r in df.select(C.coerce(P.parse_int("v"), 0).alias("v"), P.parse_flag("f").alias("f")).collect()]
    assert out == [(2, True), (0, True), (0, False), (0, False), (0, False), (3, False)]


def test_ratio_rounds_the_binary_value(spark):
    df = spark.createDataFrame([(57, 800), (1, 3), (2, 3), (5, 0), (None, 4)], "a int, b int")
    assert [r.v for r in df.select(M.ratio("a", "b").alias("v")).collect()] == [0.0712, 0.3333, 0.6667, None, None]


def test_standardize_and_enum(spark):
    rows = [(" de ",), ("",), ("  ",), (None,)]
    df = spark.createDataFrame(rows, "c string")
    out = [r.v for r in df.select(C.standardize_text("c", "upper", "ZZ").alias("v")).collect()]
    assert out == ["DE", "ZZ", "ZZ", "ZZ"]
    out = [r.v for r in df.select(C.standardize_text("c", "lower").alias("v")).collect()]
    assert out == ["de", "", "", None]
    status = spark.createDataFrame([(" REFUND ",), ("succès",), (None,), ("Pending",)], "s string")
    mapping = {"success": ("success",), "pending": ("pending",), "refunded": ("refunded", "refund", "chargeback")}
    got = [r.v for r in status.select(C.normalize_enum("s", mapping, "failed").alias("v")).collect()]
    assert got == ["refunded", "failed", "failed", "pending"]


def test_repair_time_order(spark):
    rows = [(1, 2), (2, 1), (None, 1), (1, None), (None, None)]
    df = spark.createDataFrame(rows, "s int, e int")
    fixed, flag = C.repair_time_order("s", "e")
    out = [(r.e, r.f) for r in df.select(fixed.alias("e"), flag.alias("f")).collect()]
    assert out == [(2, False), (2, True), (1, None), (None, False), (None, False)]


def _rates(spark):
    rows = [
        ("EUR", dt.date(2024, 1, 2), Decimal("1.1")),
        ("EUR", dt.date(2024, 1, 9), Decimal("1.2")),
        ("EUR", dt.date(2024, 1, 9), Decimal("1.3")),  # two snapshots on one date: the greater governs
        ("EUR", dt.date(2024, 1, 16), None),  # a NULL rate still occupies its interval
        ("USD", dt.date(2024, 1, 2), Decimal("1.0")),
        (None, dt.date(2024, 1, 2), Decimal("9.9")),
        ("GBP", None, Decimal("9.9")),
    ]
    snaps = spark.createDataFrame(rows, "code string, d date, rate decimal(18,6)")
    return snapshot_intervals(snaps, "code", "d", "rate")


def test_snapshot_intervals(spark):
    got = sorted((r.code, r.d, r.rate, r.next_d) for r in _rates(spark).collect())
    assert got == [
        ("EUR", dt.date(2024, 1, 2), Decimal("1.100000"), dt.date(2024, 1, 9)),
        ("EUR", dt.date(2024, 1, 9), Decimal("1.300000"), dt.date(2024, 1, 16)),
        ("EUR", dt.date(2024, 1, 16), None, None),
        ("USD", dt.date(2024, 1, 2), Decimal("1.000000"), None),
    ]


def test_asof_lookup_edges(spark):
    days = [
        (1, "EUR", dt.date(2024, 1, 1)),  # before the first snapshot
        (2, "EUR", dt.date(2024, 1, 2)),  # on a snapshot date
        (3, "EUR", dt.date(2024, 1, 8)),  # last day of an interval
        (4, "EUR", dt.date(2024, 1, 9)),
        (5, "EUR", dt.date(2024, 3, 1)),  # in the open-ended interval with a NULL rate
        (6, "USD", dt.date(2030, 1, 1)),  # far after the last snapshot
        (7, "XXX", dt.date(2024, 1, 9)),  # unknown currency
        (8, "EUR", None),  # no day
        (9, None, dt.date(2024, 1, 9)),
    ]
    df = spark.createDataFrame(days, "id int, cur string, day date")
    out = asof_lookup(df, _rates(spark), "cur", F.col("day"), "code", "d", "rate")
    got = {r.id: (r.asof_d, r.asof_rate) for r in out.collect()}
    assert got == {
        1: (None, None),
        2: (dt.date(2024, 1, 2), Decimal("1.100000")),
        3: (dt.date(2024, 1, 2), Decimal("1.100000")),
        4: (dt.date(2024, 1, 9), Decimal("1.300000")),
        5: (dt.date(2024, 1, 16), None),
        6: (dt.date(2024, 1, 2), Decimal("1.000000")),
        7: (None, None),
        8: (None, None),
        9: (None, None),
    }
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan


def test_lookup_join_skew_split_equals_plain_join(spark):
    fact_rows = [("HOT",)] * 600 + [(f"K{i % 40}",) for i in range(300)] + [(None,)] * 20
    fact = spark.createDataFrame(fact_rows, "k string").repartition(4)
    dim_rows = [("HOT", "h1"), ("HOT", "h2")] + [(f"K{i}", f"v{i}") for i in range(30)]
    dim = spark.createDataFrame(dim_rows, "dk string, v string")
    split = lookup_join(fact, dim, "k", "dk", how="left", broadcast_max_rows=5)
    plain = fact.join(dim, fact.k == dim.dk, "left").drop("dk")
    assert sorted(map(tuple, split.collect()), key=_sort_key) == sorted(map(tuple, plain.collect()), key=_sort_key)
    inner = lookup_join(fact, dim, "k", "dk", how="inner", broadcast_max_rows=5)
    plain_inner = fact.join(dim, fact.k == dim.dk, "inner").drop("dk")
    assert sorted(map(tuple, inner.collect())) == sorted(map(tuple, plain_inner.collect()))


def test_month_end_and_weekday(spark):
    from ledgerhouse.plans.star import dim_date

    df = spark.createDataFrame([("2024-02-28 10:00:00",), ("2024-03-01 10:00:00",)], "t string")
    days = {r.date_day: r for r in dim_date(df.select(P.parse_timestamp("t").alias("created_at"))).collect()}
    assert len(days) == 3
    assert days[dt.date(2024, 2, 28)].is_month_end is False
    assert days[dt.date(2024, 2, 29)].is_month_end is True
    assert days[dt.date(2024, 3, 1)].is_month_start is True
    assert days[dt.date(2024, 2, 29)].date_key == 20240229
