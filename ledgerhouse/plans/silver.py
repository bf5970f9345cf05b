"""Silver layer: typed, repaired copies of the raw tables, with repair flags.

Only payments are deduplicated (one row per payment_id); the lookup
tables keep every delivered row, so repeats stay visible to the checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions import parsing as P
from ledgerhouse.functions.metrics import FAILED, MONEY, PENDING, RATE, REFUNDED, SUCCESS
from ledgerhouse.operators import cleaning as C
from ledgerhouse.sources.raw import RAW_COLUMNS
from ledgerhouse.sources.store import TableStore

# Raw status spellings (trimmed, lower-cased) for each cleaned status; any
# other value, NULL and blank included, is 'failed'.
STATUS_MAPPING = {
    SUCCESS: ("success",),
    PENDING: ("pending",),
    REFUNDED: ("refunded", "refund", "chargeback"),
}
UNKNOWN_COUNTRY = "ZZ"
UNKNOWN_METHOD = "unknown"
UNKNOWN_CATEGORY = "unknown"

SILVER_PAYMENT_COLUMNS = [
    "payment_id",
    "order_id",
    "user_id",
    "merchant_id",
    "country_code",
    "currency",
    "amount",
    "payment_method",
    "status",
    "status_raw",
    "status_normalized",
    "created_at",
    "paid_at",
    "paid_at_corrected",
    "country_filled",
    "amount_filled",
]


def payment_dedup_order() -> list:
    """Order that picks the surviving copy of a payment: earliest parsed created_at,
    then the remaining raw columns in table order (byte order), NULLs last."""
    rest = [c for c in RAW_COLUMNS["payments"] if c != "payment_id"]
    return [P.parse_timestamp("created_at")] + [F.col(c) for c in rest]


def clean_payment_columns(raw: DataFrame, *more: Column) -> DataFrame:
    """Type and repair raw payment rows one by one (no dedup); flags read the raw values. `more` columns follow."""
    created = P.parse_timestamp("created_at")
    paid = P.parse_timestamp("paid_at")
    paid_fixed, paid_flag = C.repair_time_order(created, paid)
    status = C.normalize_enum("status", STATUS_MAPPING, FAILED)
    return raw.select(
        "payment_id",
        "order_id",
        "user_id",
        "merchant_id",
        C.standardize_text("country_code", "upper", UNKNOWN_COUNTRY).alias("country_code"),
        C.standardize_text("currency", "upper").alias("currency"),
        C.coerce(P.parse_decimal("amount", 18, 2), 0).cast(MONEY).alias("amount"),
        F.coalesce(F.lower(F.trim("payment_method")), F.lit(UNKNOWN_METHOD)).alias("payment_method"),
        status.alias("status"),
        F.col("status").alias("status_raw"),
        C.changed(status, F.col("status")).alias("status_normalized"),
        created.alias("created_at"),
        paid_fixed.alias("paid_at"),
        paid_flag.alias("paid_at_corrected"),
        C.is_blank("country_code").alias("country_filled"),
        F.col("amount").isNull().alias("amount_filled"),
        *more,
    )


def silver_payments(raw_payments: DataFrame, store: TableStore | None = None) -> DataFrame:
    """One cleaned row per payment_id.

    The copy with the earliest created_at wins (unparseable or NULL times
    last; ties broken by the other raw columns). Country is trimmed and
    upper-cased with 'ZZ' for NULL or blank; currency trimmed and upper-cased;
    amount a decimal rounded half away from zero, 0.00 when unusable;
    method lower-cased with 'unknown' for NULL; status mapped onto the four
    legal values; a paid_at before created_at is moved up to it. Four flags
    record the repairs. Dedup runs on the raw text, before any cleaning. With a
    `store` for the ids that repeat, only their payments are shuffled.
    """
    if store is None:
        deduped = C.dedup_earliest(raw_payments, ["payment_id"], payment_dedup_order())
    else:
        deduped = C.dedup_few_repeats(raw_payments, ["payment_id"], payment_dedup_order(), store)
    return clean_payment_columns(deduped)


def silver_users(raw_users: DataFrame) -> DataFrame:
    """Typed users with defaults; every delivered row is kept."""
    return raw_users.select(
        "user_id",
        C.standardize_text("country_code", "upper", UNKNOWN_COUNTRY).alias("country_code"),
        C.coerce(P.parse_int("vip_level"), 0).alias("vip_level"),
        P.parse_timestamp("registered_at").alias("registered_at"),
        P.parse_flag("is_active").alias("is_active"),
    )


def silver_merchants(raw_merchants: DataFrame) -> DataFrame:
    """Typed merchants with defaults; names are kept exactly as delivered."""
    return raw_merchants.select(
        "merchant_id",
        "merchant_name",
        C.standardize_text("category", "lower", UNKNOWN_CATEGORY).alias("category"),
        C.standardize_text("country_code", "upper", UNKNOWN_COUNTRY).alias("country_code"),
        P.parse_timestamp("created_at").alias("created_at"),
        P.parse_flag("is_active").alias("is_active"),
    )


def silver_currencies(raw_currencies: DataFrame) -> DataFrame:
    """Currency master rows with tidy codes and the fixed USD rate as decimal(18,6)."""
    return raw_currencies.select(
        C.standardize_text("currency_code", "upper").alias("currency_code"),
        "currency_name",
        P.parse_decimal("to_usd_rate", 18, 6).cast(RATE).alias("to_usd_rate"),
        "rate_strategy",
    )


def silver_currency_rates(raw_rates: DataFrame) -> DataFrame:
    """Weekly rate snapshots with tidy codes, typed dates and rates; every row kept."""
    return raw_rates.select(
        C.standardize_text("currency_code", "upper").alias("currency_code"),
        P.parse_date("rate_date").alias("rate_date"),
        P.parse_decimal("to_usd_rate", 18, 6).cast(RATE).alias("to_usd_rate"),
    )
