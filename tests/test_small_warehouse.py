"""A seven-payment warehouse whose every expected value is worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerhouse.plans import fx, marts, quality, reports
from ledgerhouse.plans.warehouse import Warehouse, refresh_warehouse
from ledgerhouse.sources.raw import RAW_COLUMNS

D = Decimal

# Invented payments covering one of each repair: a duplicate with a later
# time, a blank country, an unparseable amount, an alias status, a paid time
# before its creation, and unknown user, merchant and currency.
PAYMENTS = [
    ("P1", "O1", "U1", "M1", " de ", "eur", "10.05", "Success", " CARD ", "2024-01-01 10:00:00", "2024-01-01 10:05:00"),
    ("P1", "O1", "U1", "M1", "DE", "EUR", "99.00", "failed", "card", "2024-01-01 11:00:00", None),
    ("P2", "O2", "U1", "M1", "DE", "EUR", "10.05", "success", "card", "2024-01-08 23:50:00", "2024-01-09 00:10:00"),
    ("P3", "O3", "U1", "M1", None, "USD", None, "success", "wallet", "2024-01-02 12:00:00", "2024-01-02 11:00:00"),
    ("P4", "O4", "U1", "M1", "US", "USD", "5.00", "chargeback", "wallet", "2024-01-02 13:00:00", "2024-01-03 13:00:00"),
    ("P5", "O5", "U2", "M1", "US", "USD", "abc", None, None, "2024-01-02 14:00:00", None),
    ("P6", "O6", "U9", "M9", "US", "XXX", "7.00", "success", "card", "2024-01-08 09:00:00", "2024-01-08 09:01:00"),
]
USERS = [("U1", "DE", "1", "2023-01-01 00:00:00", "1"), ("U2", "US", "1", "2023-01-01 00:00:00", "1")]
MERCHANTS = [("M1", "Shop", " Retail ", "DE", "2023-01-01 00:00:00", "1")]
CURRENCIES = [("USD", "US dollar", "1.000000", "fixed_latest"), ("EUR", "Euro", "1.080000", "fixed_latest")]
RATES = [("EUR", "2024-01-02", "1.100000"), ("EUR", "2024-01-09", "1.200000"), ("USD", "2024-01-02", "1.000000")]


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    src = str(tmp_path_factory.mktemp("small-src"))
    for name, rows in [
        ("payments", PAYMENTS),
        ("users", USERS),
        ("merchants", MERCHANTS),
        ("currencies", CURRENCIES),
        ("currency_rates", RATES),
    ]:
        cols = ", ".join(f"{c} string" for c in RAW_COLUMNS[name])
        spark.createDataFrame(rows, cols).coalesce(1).write.parquet(os.path.join(src, f"{name}.parquet"))
    root = str(tmp_path_factory.mktemp("small-wh"))
    return Warehouse(spark, src, root)


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_silver_payments(wh):
    s = by(wh.silver_payments(), "payment_id")
    assert sorted(s) == ["P1", "P2", "P3", "P4", "P5", "P6"]
    p1 = s["P1"]
    assert (p1.country_code, p1.currency, p1.status, p1.payment_method, p1.status_normalized) == ("DE", "EUR", "success", "card", True)
    assert p1.amount == D("10.05")
    p3 = s["P3"]
    assert (p3.country_code, p3.amount, p3.paid_at) == ("ZZ", D("0.00"), dt.datetime(2024, 1, 2, 12, 0))
    assert (p3.country_filled, p3.amount_filled, p3.paid_at_corrected) == (True, True, True)
    assert s["P4"].status == "refunded"
    p5 = s["P5"]
    assert (p5.status, p5.payment_method, p5.amount, p5.amount_filled) == ("failed", "unknown", D("0.00"), False)


def test_dim_date(wh):
    days = by(wh.dim_date(), "date_day")
    assert len(days) == 8
    assert min(days) == dt.date(2024, 1, 1) and max(days) == dt.date(2024, 1, 8)
    sunday = days[dt.date(2024, 1, 7)]
    assert (sunday.day_of_week, sunday.day_name, sunday.is_weekend) == (0, "Sunday", True)
    assert days[dt.date(2024, 1, 1)].month_name == "January"


def test_fact(wh):
    f = by(wh.fct_payments(), "payment_id")
    usd = {k: v.amount_usd for k, v in f.items()}
    assert usd == {"P1": D("10.85"), "P2": D("10.85"), "P3": D("0.00"), "P4": D("5.00"), "P5": D("0.00"), "P6": None}
    assert (f["P6"].user_key, f["P6"].merchant_key, f["P6"].currency_key) == (None, None, None)
    assert sorted(r.payment_key for r in f.values()) == [1, 2, 3, 4, 5, 6]
    assert f["P1"].payment_key == 1 and f["P6"].payment_key == 6


def test_daily_kpi(wh):
    k = by(wh.daily_kpi(), "date_day")
    assert sorted(k) == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 8)]
    rows = [k[d] for d in sorted(k)]
    assert [r.gmv_usd for r in rows] == [D("10.85"), D("0.00"), D("10.85")]
    assert [r.gmv_7d_avg for r in rows] == [1.55, 1.55, 3.10]
    assert [r.gmv_dod_pct for r in rows] == [None, -1.0, None]
    assert [r.gmv_prev_week for r in rows] == [None, None, None]


def test_funnel_channels_countries(wh):
    f = by(wh.payment_funnel(), "status")
    assert (f["success"].payments, f["success"].amount_usd) == (4, D("21.70"))
    assert (f["refunded"].payments, f["refunded"].amount_usd) == (1, D("5.00"))
    assert (f["failed"].payments, f["failed"].amount_usd) == (1, D("0.00"))
    c = by(wh.channel_failure_rate(), "payment_method")
    assert {m: r.failure_rate for m, r in c.items()} == {"unknown": 1.0, "card": 0.0, "wallet": 0.0}
    g = by(wh.gmv_by_country(), "country_code")
    assert {m: r.net_gmv_usd for m, r in g.items()} == {"DE": D("21.70"), "ZZ": D("0.00"), "US": D("-5.00")}
    assert [r.country_code for r in wh.gmv_by_country().collect()] == ["DE", "ZZ", "US"]


def test_refunds_by_category_and_vip(wh):
    r = by(wh.refund_rate_by_merchant_category(), "category")
    assert (r["retail"].refund_payments, r["retail"].success_payments, r["retail"].refund_rate, r["retail"].refund_amount_usd) == (
        1, 3, 0.3333, D("5.00"))
    assert (r[None].refund_payments, r[None].success_payments, r[None].refund_rate, r[None].refund_amount_usd) == (0, 1, 0.0, D("0.00"))
    v = by(wh.vip_gmv_summary(), "vip_level")
    assert (v[1].paying_users, v[1].payments, v[1].gmv_usd, v[1].gmv_per_user) == (2, 5, D("21.70"), 10.85)
    assert (v[None].paying_users, v[None].payments, v[None].gmv_usd, v[None].gmv_per_user) == (0, 1, None, None)


def test_fx_impact(wh):
    i = by(wh.currency_rate_impact(), "rate_strategy")
    assert (i["fixed_latest"].gmv_usd, i["fixed_latest"].success_payments) == (D("21.71"), 3)
    assert (i["daily_rate"].gmv_usd, i["daily_rate"].success_payments) == (D("12.06"), 4)
    assert [r.rate_strategy for r in reports.report_fx_impact(wh.currency_rate_impact()).collect()] == ["daily_rate", "fixed_latest"]


def test_audit(wh):
    a = wh.data_quality_audit().collect()[0]
    assert tuple(a) == (7, 1, 1, 1, 2, 1, 6, 14.286, 71.429)


def test_checks(wh):
    fails = quality.check_foreign_keys_resolve(wh.fct_payments(), wh.dim_user(), wh.dim_merchant(), wh.dim_date(), wh.dim_currency())
    assert [r.payment_id for r in fails.collect()] == ["P6"]
    assert quality.check_relationship_merchant(wh.fct_payments(), wh.dim_merchant()).count() == 0
    assert quality.check_dirty_rate(wh.data_quality_audit()).count() == 1
    report = by(quality.quality_report(wh.checked_tables()).where("check_name = 'not_null' and table_name = 'fct_payments'"), "column_name")
    failing = sorted(c for c, r in report.items() if not r.passed)
    assert failing == ["amount_usd", "currency_key", "merchant_key", "user_key"]


def test_quality_report_has_52_checks(wh):
    report = quality.quality_report(wh.checked_tables())
    assert report.count() == 52
    assert report.select("check_name", "table_name", "column_name").distinct().count() == 52


def test_daily_fx_fact(wh):
    f = by(fx.fct_payments_daily_fx(wh.fct_payments(), wh.dim_currency_rate()), "payment_id")
    assert f["P2"].rate_date == dt.date(2024, 1, 9) and f["P2"].daily_rate == D("1.200000")
    assert f["P1"].daily_rate is None and f["P1"].rate_date is None
    assert f["P6"].daily_rate is None


def test_reports(wh):
    top = reports.report_top_countries(wh.gmv_by_country().repartition(3))
    assert [r.country_code for r in top.collect()] == ["DE", "ZZ", "US"]
    latest = reports.report_latest_kpi(wh.daily_kpi(), 2).collect()
    assert [r.date_day for r in latest] == [dt.date(2024, 1, 8), dt.date(2024, 1, 2)]
    counts = by(reports.report_layer_counts(wh.raw("payments"), wh.fct_payments()), "t")
    assert counts["bronze.raw_payments"].c == 7 and counts["gold.fct_payments"].c == 6


def test_average_order_value(wh):
    a = by(marts.average_order_value(wh.fct_payments()), "country_code")
    assert (a["DE"].success_payments, a["DE"].gmv_usd, a["DE"].avg_order_value) == (2, D("21.70"), 10.85)
    assert (a["US"].success_payments, a["US"].gmv_usd, a["US"].avg_order_value) == (1, None, None)


def test_refresh_twice_gives_same_counts(spark, wh, tmp_path):
    root = str(tmp_path / "refresh")
    first = sorted(tuple(r) for r in refresh_warehouse(spark, wh.source_dir, root).collect())
    second = sorted(tuple(r) for r in refresh_warehouse(spark, wh.source_dir, root).collect())
    resumed = sorted(tuple(r) for r in refresh_warehouse(spark, wh.source_dir, root, resume=True).collect())
    assert len(first) == 24 and first == second == resumed
