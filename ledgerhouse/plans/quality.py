"""Data-quality audits and checks over the raw, silver and gold payment tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions import metrics as M
from ledgerhouse.functions import parsing as P
from ledgerhouse.functions.metrics import STATUSES
from ledgerhouse.operators import checks as K
from ledgerhouse.operators.joins import lookup_join
from ledgerhouse.sources.raw import RAW_COLUMNS

AUDIT_COLUMNS = [
    "bronze_rows",
    "duplicate_rows_removed",
    "null_country_fixed",
    "null_amount_filled",
    "illegal_status_normalized",
    "out_of_order_fixed",
    "silver_rows",
    "duplicate_rate_pct",
    "dirty_rows_pct",
]


def data_quality_audit(raw_payments: DataFrame, silver_payments: DataFrame) -> DataFrame:
    """One row: what cleaning removed and repaired, with duplicate and dirty-row percentages.

    Defects are counted on raw rows, before dedup: country NULL or exactly
    empty, amount NULL, status NULL or not a legal status once trimmed and
    lower-cased, and paid_at before created_at when both parse. A row with
    several defects counts several times. Raw and silver rows are read in one
    pass through a union, so there is no join; the single distinct count
    shuffles payment ids once. Percentages are NULL on empty input.
    """
    created = P.parse_timestamp("created_at")
    paid = P.parse_timestamp("paid_at")
    raw = raw_payments.select(
        F.lit(False).alias("_silver"),
        "payment_id",
        (F.col("country_code").isNull() | (F.col("country_code") == "")).alias("_country"),
        F.col("amount").isNull().alias("_amount"),
        F.coalesce(~F.lower(F.trim("status")).isin(*STATUSES), F.lit(True)).alias("_status"),
        F.coalesce(paid < created, F.lit(False)).alias("_order"),
    )
    silver = silver_payments.select(
        F.lit(True).alias("_silver"),
        F.lit(None).cast("string").alias("payment_id"),
        *[F.lit(False).alias(c) for c in ("_country", "_amount", "_status", "_order")],
    )
    counts = raw.unionByName(silver).agg(
        F.count_if(~F.col("_silver")).alias("bronze_rows"),
        F.countDistinct("payment_id").alias("_ids"),
        F.count_if("_country").alias("null_country_fixed"),
        F.count_if("_amount").alias("null_amount_filled"),
        F.count_if("_status").alias("illegal_status_normalized"),
        F.count_if("_order").alias("out_of_order_fixed"),
        F.count_if("_silver").alias("silver_rows"),
    )
    dup = F.col("bronze_rows") - F.col("_ids")
    dirty = F.col("null_country_fixed") + F.col("null_amount_filled") + F.col("illegal_status_normalized") + F.col("out_of_order_fixed")
    return counts.select(
        "bronze_rows",
        dup.alias("duplicate_rows_removed"),
        "null_country_fixed",
        "null_amount_filled",
        "illegal_status_normalized",
        "out_of_order_fixed",
        "silver_rows",
        M.ratio(dup * 100, "bronze_rows", 3).alias("duplicate_rate_pct"),
        M.ratio(dirty * 100, "bronze_rows", 3).alias("dirty_rows_pct"),
    )


# -- singular checks -----------------------------------------------------------


def check_unique_payment_ids(raw_payments: DataFrame) -> DataFrame:
    """Raw payment_ids delivered more than once, with their number of rows."""
    return K.check_unique(raw_payments, "payment_id", "occurrences")


def check_accepted_status(raw_payments: DataFrame) -> DataFrame:
    """Raw status texts outside the four legal values (exact text), with row counts; NULL passes."""
    return K.check_accepted_values(raw_payments, "status", STATUSES, "raw_rows")


def check_not_null_amount_usd(fct: DataFrame) -> DataFrame:
    """Fact rows without a USD amount."""
    return K.check_not_null(fct, "amount_usd").select("payment_key", "payment_id", "currency")


def check_relationship_merchant(fct: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL merchant_key is missing from the given merchant dimension."""
    return K.check_relationship(fct, "merchant_key", dim_merchant, "merchant_key").select("payment_key", "merchant_key")


def check_foreign_keys_resolve(
    fct: DataFrame, dim_user: DataFrame, dim_merchant: DataFrame, dim_date: DataFrame, dim_currency: DataFrame
) -> DataFrame:
    """payment_id of every fact row whose user, merchant, date or currency key is NULL or unresolved.

    Unresolved keys are found among the fact's distinct keys (see
    ``missing_keys``); only that small set is then matched against the
    fact rows, together with the NULL-key test.
    """
    dims = {"user_key": dim_user, "merchant_key": dim_merchant, "date_key": dim_date, "currency_key": dim_currency}
    rows = fct.select("payment_id", *dims)
    failing = None
    for key, dim in dims.items():
        bad = K.missing_keys(rows, key, dim, key).select(F.col(key).alias(f"_{key}_bad"), F.lit(True).alias(f"_{key}_flag"))
        rows = rows.join(bad, F.col(key) == F.col(f"_{key}_bad"), "left")
        cond = F.col(key).isNull() | F.col(f"_{key}_flag").isNotNull()
        failing = cond if failing is None else failing | cond
    return rows.where(failing).select("payment_id")


def _negative() -> Column:
    return (F.col("amount") < 0) | (F.col("amount_usd") < 0)


def check_amounts_non_negative(fct: DataFrame) -> DataFrame:
    """Fact rows with a negative original or USD amount; zero and NULL pass."""
    return fct.where(_negative()).select("payment_id", "amount", "amount_usd")


def check_success_rate_range(summary: DataFrame, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Daily summary rows whose success rate lies outside [lo, hi]; NULL passes."""
    rate = F.col("success_rate")
    return summary.where((rate < lo) | (rate > hi)).select("date_day", "country_code", "currency", "success_rate")


def check_gmv_wow_drop(kpi: DataFrame, threshold: float = -0.30) -> DataFrame:
    """Days before the latest whose week-over-week GMV change is strictly below `threshold`."""
    latest = kpi.agg(F.max("date_day")).scalar()
    return kpi.where((F.col("date_day") < latest) & (F.col("gmv_wow_pct") < F.lit(threshold))).select(
        "date_day", "gmv_wow_pct"
    )


def check_dirty_rate(audit: DataFrame, max_pct: float = 5.0) -> DataFrame:
    """The audit row when its dirty-row percentage is strictly above `max_pct`."""
    return audit.where(F.col("dirty_rows_pct") > F.lit(max_pct)).select(*AUDIT_COLUMNS)


# -- other audits ----------------------------------------------------------------


def silver_repair_counts(silver_payments: DataFrame) -> DataFrame:
    """One row: silver rows and how many carry each repair flag (NULL flags not counted)."""
    return silver_payments.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.col("country_filled")).alias("country_filled_rows"),
        F.count_if(F.col("amount_filled")).alias("amount_filled_rows"),
        F.count_if(F.col("status_normalized")).alias("status_normalized_rows"),
        F.count_if(F.col("paid_at_corrected")).alias("paid_at_corrected_rows"),
    )


def status_normalization_breakdown(silver_payments: DataFrame) -> DataFrame:
    """Per exact raw status text (NULL included): the mapped status, the flag and the payment count."""
    return silver_payments.groupBy("status_raw", "status", "status_normalized").agg(F.count(F.lit(1)).alias("payments"))


def _orphans(payments: DataFrame, col: str, lookup: DataFrame, ref_col: str, kind: str) -> DataFrame:
    """Payments whose `col` matches no lookup value; NULL always fails.

    Only the distinct payment values are compared with the lookup table; the
    failing values are then looked up against the payments.
    """
    bad = K.missing_keys(payments, col, lookup, ref_col).select(F.col(col).alias("_bad_value"))
    failing = payments.join(bad, F.col(col) == F.col("_bad_value"), "left_semi").unionByName(payments.where(F.col(col).isNull()))
    return failing.select("payment_id", F.lit(kind).alias("key_kind"), F.col(col).alias("key_value"))


def orphan_payment_keys(
    silver_payments: DataFrame, silver_users: DataFrame, silver_merchants: DataFrame, silver_currencies: DataFrame
) -> DataFrame:
    """One row per cleaned payment and failing key kind: user, merchant or currency matching no row of its cleaned lookup table."""
    p = silver_payments.select("payment_id", "user_id", "merchant_id", "currency")
    return (
        _orphans(p, "user_id", silver_users, "user_id", "user")
        .unionByName(_orphans(p, "merchant_id", silver_merchants, "merchant_id", "merchant"))
        .unionByName(_orphans(p, "currency", silver_currencies, "currency_code", "currency"))
    )


def duplicate_payment_conflicts(raw_payments: DataFrame) -> DataFrame:
    """Per payment_id delivered more than once: copies, distinct versions and the columns that disagree.

    A column disagrees when its values are not all equal across the copies,
    NULL counting as a value: its minimum differs from its maximum, or some
    copies are NULL and others not. That needs no per-column distinct count,
    so the whole check is one aggregation with a single distinct (over the
    whole row).
    """
    cols = RAW_COLUMNS["payments"]
    others = [c for c in cols if c != "payment_id"]
    aggs = [F.count(F.lit(1)).alias("copies"), F.countDistinct(F.struct(*cols)).alias("versions")]
    for c in others:
        aggs += [
            F.min(c).alias(f"_min_{c}"),
            F.max(c).alias(f"_max_{c}"),
            F.count(c).alias(f"_n_{c}"),
        ]
    grouped = raw_payments.groupBy("payment_id").agg(*aggs).where(F.col("copies") >= 2)
    differs = [
        F.when(
            (F.col(f"_min_{c}") != F.col(f"_max_{c}"))
            | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("copies"))),
            F.lit(c),
        )
        for c in others
    ]
    return grouped.select(
        "payment_id",
        "copies",
        "versions",
        F.filter(F.array(*differs), lambda x: x.isNotNull()).alias("differing_columns"),
    )


def payment_type_violations(raw_payments: DataFrame, silver_currencies: DataFrame) -> DataFrame:
    """Quarantine: one row per raw payment row and failed typing rule, with the raw text checked."""
    codes = silver_currencies.where(F.col("currency_code").isNotNull()).select(
        F.col("currency_code").alias("_code")
    ).distinct().withColumn("_known", F.lit(True))
    cur = F.upper(F.trim("currency"))
    rows = lookup_join(raw_payments.withColumn("_cur", cur), codes, "_cur", "_code")
    rules = [
        ("amount_unparseable", "amount", F.col("amount").isNotNull() & ~P.is_decimal_text("amount")),
        ("created_at_missing", "created_at", F.col("created_at").isNull()),
        ("created_at_unparseable", "created_at", F.col("created_at").isNotNull() & P.parse_timestamp("created_at").isNull()),
        ("paid_at_unparseable", "paid_at", F.col("paid_at").isNotNull() & P.parse_timestamp("paid_at").isNull()),
        ("currency_unknown", "currency", F.col("_known").isNull()),
    ]
    failed = F.array(
        *[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.col(col).alias("raw_value"))) for rule, col, cond in rules]
    )
    return (
        rows.select("payment_id", F.explode(F.filter(failed, lambda x: x.isNotNull())).alias("_v"))
        .select("payment_id", F.col("_v.rule").alias("rule"), F.col("_v.raw_value").alias("raw_value"))
    )


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a table of text: rows, NULLs, different values, first and last value and greatest length.

    Values are counted per task before they are shuffled, so a value that fills a column costs little. Each column is counted by tasks of
    its own, which hold the different values of one column and not those of all.
    """
    columns = table.sparkSession.createDataFrame([(name, c) for c in table.columns], "table_name string, column_name string")
    values = lambda c: table.groupBy(F.col(f"`{c}`").alias("value")).agg(F.count("*").alias("n"))
    found = reduce(DataFrame.unionByName, [values(c).groupBy(F.lit(c).alias("column")).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max(F.length("value")).alias("max_length"),
    ) for c in table.columns])
    count = lambda c, out: F.coalesce(c, F.lit(0)).cast("bigint").alias(out)
    return columns.join(found, F.col("column_name") == F.col("column"), "left").select(
        "table_name", "column_name", count("rows", "row_count"), count("nulls", "null_count"), count("distinct", "distinct_count"),
        "min_value", "max_value", "max_length",
    )


# -- the full check suite ----------------------------------------------------------

UNIQUE_CHECKS = [
    ("silver_payments", "payment_id"),
    ("dim_user", "user_key"),
    ("dim_user", "user_id"),
    ("dim_merchant", "merchant_key"),
    ("dim_merchant", "merchant_id"),
    ("dim_date", "date_key"),
    ("dim_date", "date_day"),
    ("dim_currency", "currency_key"),
    ("dim_currency", "currency_code"),
    ("fct_payments", "payment_key"),
    ("fct_payments", "payment_id"),
    ("daily_kpi", "date_day"),
]
NOT_NULL_CHECKS = {
    "silver_payments": ["payment_id", "amount", "status", "created_at"],
    "dim_user": ["user_key", "user_id", "country_code"],
    "dim_merchant": ["merchant_key", "merchant_id"],
    "dim_date": ["date_key", "date_day"],
    "dim_currency": ["currency_key", "currency_code", "to_usd_rate"],
    "fct_payments": [
        "payment_key",
        "payment_id",
        "amount",
        "amount_usd",
        "status",
        "user_key",
        "merchant_key",
        "date_key",
        "currency_key",
        "country_code",
        "created_at",
    ],
    "daily_kpi": ["date_day", "gmv_usd", "success_rate"],
    "daily_payment_summary": ["total_payments"],
}
ACCEPTED_STATUS_CHECKS = ["silver_payments", "fct_payments"]
RELATIONSHIP_CHECKS = [
    ("user_key", "dim_user"),
    ("merchant_key", "dim_merchant"),
    ("date_key", "dim_date"),
    ("currency_key", "dim_currency"),
]
REPORT_SCHEMA = "check_name string, table_name string, column_name string, failures bigint, passed boolean"


# A check's name, its table and its column, None for checks of whole rows.
Check = tuple[str, str, str | None]


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def _row_failures(rows: DataFrame, conditions: list[Column], statuses: bool) -> DataFrame:
    """One row: for how many rows each condition holds and, with `statuses`, how many statuses aren't legal. One pass."""
    names = [f"_{i}" for i in range(len(conditions))]
    counts = [F.count_if(c).alias(n) for c, n in zip(conditions, names)]
    if not statuses:
        return rows.agg(*counts)
    illegal = F.count_if(F.col("status").isNotNull() & ~F.col("status").isin(*STATUSES))
    return rows.groupBy("status").agg(*counts).agg(*[F.sum(n).alias(n) for n in names], illegal.alias("_statuses"))


def check_suite(tables: dict[str, DataFrame]) -> list[tuple[list[Check], DataFrame]]:
    """The 52 checks as (checks, one-row frame with the failure count of each).

    All checks of a table that look at one row at a time share one pass over it; for the fact
    that includes its keys, looked up in the four dimensions. Each uniqueness check groups by its column.
    """
    suite: list[tuple[list[Check], DataFrame]] = []
    for table, col in UNIQUE_CHECKS:
        suite.append(([("unique", table, col)], _count(K.check_unique(tables[table], col))))
    for table, cols in NOT_NULL_CHECKS.items():
        rows = tables[table]
        conditions = {("not_null", table, c): F.col(c).isNull() for c in cols}
        if table == "fct_payments":
            unresolved = F.lit(False)
            for key, dim in RELATIONSHIP_CHECKS:
                known = tables[dim].select(F.col(key).alias(f"_{key}")).distinct()
                rows = rows.join(known, F.col(key) == F.col(f"_{key}"), "left")
                conditions["relationships", table, key] = F.col(key).isNotNull() & F.col(f"_{key}").isNull()
                unresolved |= F.col(f"_{key}").isNull()
            conditions["check_foreign_keys_resolve", table, None] = unresolved
            conditions["check_amounts_non_negative", table, None] = _negative()
        statuses = table in ACCEPTED_STATUS_CHECKS
        checks = [*conditions, *([("accepted_values", table, "status")] if statuses else [])]
        suite.append((checks, _row_failures(rows, list(conditions.values()), statuses)))
    suite += [
        ([("check_success_rate_range", "daily_payment_summary", None)], _count(check_success_rate_range(tables["daily_payment_summary"]))),
        ([("check_gmv_wow_drop", "daily_kpi", None)], _count(check_gmv_wow_drop(tables["daily_kpi"]))),
        ([("check_dirty_rate", "data_quality_audit", None)], _count(check_dirty_rate(tables["data_quality_audit"]))),
    ]
    return suite


def quality_report(tables: dict[str, DataFrame], parallelism: int = 8) -> DataFrame:
    """All 52 warehouse checks, one row each: check_name, table_name, column_name, failures, passed.

    The groups of checks (see ``check_suite``) are independent Spark jobs
    submitted from a small thread pool, so the cluster runs them side by side;
    only the 52 counts come back to the driver.
    """
    from concurrent.futures import ThreadPoolExecutor

    def evaluate(group: tuple[list[Check], DataFrame]) -> list[tuple]:
        checks, counts = group
        return [(*check, int(failures or 0), not failures) for check, failures in zip(checks, counts.first())]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = [r for part in pool.map(evaluate, check_suite(tables)) for r in part]
    return tables["fct_payments"].sparkSession.createDataFrame(rows, REPORT_SCHEMA)
