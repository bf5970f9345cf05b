"""The warehouse: every layer built from a folder of source files into a warehouse folder.

Layers, in build order:
  raw     raw_payments, raw_users, raw_merchants, raw_currencies, raw_currency_rates
  silver  silver_payments, silver_users, silver_merchants, silver_currencies, silver_currency_rates
  gold    dim_user, dim_merchant, dim_currency, dim_date, fct_payments
  mart    daily_payment_summary, daily_kpi, payment_funnel, channel_failure_rate,
          gmv_by_country, refund_rate_by_merchant_category, vip_gmv_summary,
          currency_rate_impact, data_quality_audit

Each table is written to Parquet and read back before the next layer reads
it, so the dedup shuffle and key assignment run once however many tables
consume them, and a lost executor never forces a rebuild of an earlier layer.
A table records its completion together with a fingerprint of the source
files; asking for a table that is complete for the same inputs reads it
instead of rebuilding it. That is what lets an interrupted refresh resume.
"""

from __future__ import annotations

import json
import threading
import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.plans import fx, marts, quality, silver, star
from ledgerhouse.sources.raw import GROWING_SOURCES, SOURCES, read_source, source_fingerprint, source_path, spread
from ledgerhouse.sources.store import TableStore

SILVER_TABLES = ["silver_payments", "silver_users", "silver_merchants", "silver_currencies", "silver_currency_rates"]
GOLD_TABLES = ["dim_user", "dim_merchant", "dim_currency", "dim_date", "fct_payments"]
MART_TABLES = [
    "daily_payment_summary",
    "daily_kpi",
    "payment_funnel",
    "channel_failure_rate",
    "gmv_by_country",
    "refund_rate_by_merchant_category",
    "vip_gmv_summary",
    "currency_rate_impact",
    "data_quality_audit",
]

# Stored row order of the marts that define one.
MART_ORDER = {
    "payment_funnel": lambda: [F.col("payments").desc()],
    "channel_failure_rate": lambda: [F.col("failure_rate").desc_nulls_last()],
    "gmv_by_country": lambda: [F.col("net_gmv_usd").desc_nulls_last()],
    "refund_rate_by_merchant_category": lambda: [F.col("refund_rate").desc_nulls_last()],
    "vip_gmv_summary": lambda: [F.col("vip_level").asc_nulls_last()],
}


class RefreshFailed(RuntimeError):
    """Raised by a strict refresh when any data check fails."""


class Warehouse:
    """Lazily built, stored tables of one warehouse folder fed by one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str, rebuild: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.store = TableStore(spark, root)
        self.inputs = source_fingerprint(self.store, source_dir)
        self.rebuild = rebuild
        self._built: set[tuple[str, str]] = set()
        self._lock = threading.Lock()
        self._building: dict[tuple[str, str], threading.Lock] = {}

    # -- generic ---------------------------------------------------------------
    def inputs_of(self, layer: str, name: str) -> str | None:
        """What the record of a table must name as its input for the table to be current."""
        return self.inputs

    def table(self, layer: str, name: str, build: Callable[[], DataFrame], small: bool = False) -> DataFrame:
        """The stored table, built first unless it is complete for the current inputs."""
        key = (layer, name)
        sort_by = MART_ORDER[name]() if name in MART_ORDER else []
        inputs = self.inputs_of(layer, name)
        with self._lock:
            table_lock = self._building.setdefault(key, threading.Lock())
        with table_lock:  # concurrent callers wait for one build instead of writing twice
            fresh = key in self._built or (not self.rebuild and self.store.is_complete(layer, name, inputs))
            if fresh:
                stored = self.store.read(layer, name)
                return stored.orderBy(*sort_by) if sort_by else stored
            out = self.store.write(build(), layer, name, inputs=inputs, small=small, sort_by=sort_by)
            self._built.add(key)
            return out

    def row_count(self, layer: str, name: str) -> int | None:
        st = self.store.state(layer, name)
        return st.get("rows") if self.store.is_complete(layer, name) else None

    # -- raw -------------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        """raw_<name>: the source file landed unchanged as text; a missing file keeps the earlier table."""
        table = f"raw_{name}"
        found = source_path(self.store, self.source_dir, name)
        if found is None:
            if self.store.is_complete("raw", table):
                return self.store.read("raw", table)
            raise FileNotFoundError(f"no source file for {name} in {self.source_dir} and no earlier raw table")
        def land() -> DataFrame:
            df = read_source(self.spark, found[0], found[1], name)
            return spread(df) if name in GROWING_SOURCES else df

        return self.table("raw", table, land)

    # -- silver ----------------------------------------------------------------
    def silver_payments(self) -> DataFrame:
        return self.table("silver", "silver_payments", lambda: silver.silver_payments(self.raw("payments"), self.store))

    def silver_users(self) -> DataFrame:
        return self.table("silver", "silver_users", lambda: silver.silver_users(self.raw("users")))

    def silver_merchants(self) -> DataFrame:
        return self.table("silver", "silver_merchants", lambda: silver.silver_merchants(self.raw("merchants")))

    def silver_currencies(self) -> DataFrame:
        return self.table("silver", "silver_currencies", lambda: silver.silver_currencies(self.raw("currencies")), small=True)

    def silver_currency_rates(self) -> DataFrame:
        return self.table(
            "silver", "silver_currency_rates", lambda: silver.silver_currency_rates(self.raw("currency_rates")), small=True
        )

    # -- gold ------------------------------------------------------------------
    def dim_user(self) -> DataFrame:
        return self.table(
            "gold", "dim_user", lambda: star.dim_user(self.silver_users(), self.store, self.row_count("silver", "silver_users"))
        )

    def dim_merchant(self) -> DataFrame:
        return self.table(
            "gold",
            "dim_merchant",
            lambda: star.dim_merchant(self.silver_merchants(), self.store, self.row_count("silver", "silver_merchants")),
        )

    def dim_currency(self) -> DataFrame:
        return self.table(
            "gold",
            "dim_currency",
            lambda: star.dim_currency(self.silver_currencies(), self.store, self.row_count("silver", "silver_currencies")),
            small=True,
        )

    def dim_date(self) -> DataFrame:
        return self.table("gold", "dim_date", lambda: star.dim_date(self.silver_payments()), small=True)

    def fct_payments(self) -> DataFrame:
        def build() -> DataFrame:
            dims = {"dim_user": self.dim_user(), "dim_merchant": self.dim_merchant(), "dim_currency": self.dim_currency()}
            return star.fct_payments(
                self.silver_payments(),
                dims["dim_user"],
                dims["dim_merchant"],
                dims["dim_currency"],
                self.store,
                self.row_count("silver", "silver_payments"),
                {name: self.row_count("gold", name) for name in dims},
            )

        return self.table("gold", "fct_payments", build)

    def dim_currency_rate(self) -> DataFrame:
        return self.table("gold", "dim_currency_rate", lambda: fx.dim_currency_rate(self.silver_currency_rates()), small=True)

    # -- marts -----------------------------------------------------------------
    def daily_payment_summary(self) -> DataFrame:
        # Grows with the history (days x countries x currencies): written in parallel, not as one file.
        return self.table("mart", "daily_payment_summary", lambda: marts.daily_payment_summary(self.fct_payments()))

    def daily_kpi(self) -> DataFrame:
        return self.table("mart", "daily_kpi", lambda: marts.daily_kpi(self.fct_payments()), small=True)

    def payment_funnel(self) -> DataFrame:
        return self.table("mart", "payment_funnel", lambda: marts.payment_funnel(self.fct_payments()), small=True)

    def channel_failure_rate(self) -> DataFrame:
        return self.table("mart", "channel_failure_rate", lambda: marts.channel_failure_rate(self.fct_payments()), small=True)

    def gmv_by_country(self) -> DataFrame:
        return self.table("mart", "gmv_by_country", lambda: marts.gmv_by_country(self.fct_payments()), small=True)

    def refund_rate_by_merchant_category(self) -> DataFrame:
        return self.table(
            "mart",
            "refund_rate_by_merchant_category",
            lambda: marts.refund_rate_by_merchant_category(self.fct_payments(), self.dim_merchant()),
            small=True,
        )

    def vip_gmv_summary(self) -> DataFrame:
        return self.table(
            "mart", "vip_gmv_summary", lambda: marts.vip_gmv_summary(self.fct_payments(), self.dim_user()), small=True
        )

    def currency_rate_impact(self) -> DataFrame:
        return self.table(
            "mart",
            "currency_rate_impact",
            lambda: fx.currency_rate_impact(self.silver_payments(), self.silver_currencies(), self.dim_currency_rate()),
            small=True,
        )

    def data_quality_audit(self) -> DataFrame:
        return self.table(
            "mart",
            "data_quality_audit",
            lambda: quality.data_quality_audit(self.raw("payments"), self.silver_payments()),
            small=True,
        )

    # -- checks ----------------------------------------------------------------
    def checked_tables(self) -> dict[str, DataFrame]:
        return {
            "silver_payments": self.silver_payments(),
            "dim_user": self.dim_user(),
            "dim_merchant": self.dim_merchant(),
            "dim_date": self.dim_date(),
            "dim_currency": self.dim_currency(),
            "fct_payments": self.fct_payments(),
            "daily_kpi": self.daily_kpi(),
            "daily_payment_summary": self.daily_payment_summary(),
            "data_quality_audit": self.data_quality_audit(),
        }

    def quality_report(self) -> DataFrame:
        return self.table("checks", "quality_report", lambda: quality.quality_report(self.checked_tables()), small=True)


REFRESH_SCHEMA = "table_name string, layer string, row_count bigint"


def build_in_order(stages: list[list[Callable[[], DataFrame]]], parallelism: int) -> None:
    """Run stages one after another; the builds inside a stage are independent.

    Independent tables are written by concurrent Spark jobs from a small
    thread pool, so small tables do not leave the cluster idle. The first
    failure stops the run before the next stage starts.
    """
    from concurrent.futures import ThreadPoolExecutor

    for builds in stages:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(builds)))) as pool:
            for future in [pool.submit(b) for b in builds]:
                future.result()


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    root: str,
    run_checks: bool = True,
    resume: bool = False,
    strict: bool = False,
    parallelism: int = 4,
) -> DataFrame:
    """Build every layer in order and return (table_name, layer, row_count) for the 24 tables.

    Without `resume`, every table is rebuilt from the current source files.
    With `resume`, tables already complete for the same source files are
    kept, so a stopped refresh continues from the first incomplete table
    and a finished one changes nothing. Any exception stops the run before
    later layers. After the build the 52 checks run; failures are recorded
    in ``_state/refresh.json`` and warned about, and with `strict` the run
    raises ``RefreshFailed`` (after the tables are written).
    """
    wh = Warehouse(spark, source_dir, root, rebuild=not resume)
    wh.store.write_text(f"{wh.store.root}/_state/refresh.json", json.dumps({"status": "running", "inputs": wh.inputs}))
    build_in_order(
        [
            [lambda n=n: wh.raw(n) for n in SOURCES],
            [getattr(wh, n) for n in SILVER_TABLES],
            [wh.dim_user, wh.dim_merchant, wh.dim_currency, wh.dim_date],
            [wh.fct_payments],
            [getattr(wh, n) for n in MART_TABLES],
        ],
        parallelism,
    )
    failing: list[str] = []
    if run_checks:
        report = wh.quality_report()
        failing = [
            f"{r['check_name']}:{r['table_name']}.{r['column_name']}"
            for r in report.where(~F.col("passed")).select("check_name", "table_name", "column_name").collect()
        ]
    status = "failed" if failing else "succeeded"
    wh.store.write_text(
        f"{wh.store.root}/_state/refresh.json",
        json.dumps({"status": status, "inputs": wh.inputs, "failing_checks": failing}),
    )
    rows = [(f"raw_{n}", "raw", wh.row_count("raw", f"raw_{n}")) for n in SOURCES]
    rows += [(n, "silver", wh.row_count("silver", n)) for n in SILVER_TABLES]
    rows += [(n, "gold", wh.row_count("gold", n)) for n in GOLD_TABLES]
    rows += [(n, "mart", wh.row_count("mart", n)) for n in MART_TABLES]
    if failing:
        message = f"{len(failing)} data checks failed: {', '.join(failing)}"
        if strict:
            raise RefreshFailed(message)
        warnings.warn(message, stacklevel=2)
    return spark.createDataFrame(rows, REFRESH_SCHEMA)
