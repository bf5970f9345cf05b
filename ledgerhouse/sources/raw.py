"""Raw source files: declared all-text schemas, reading, and landing as raw tables.

Source files are delivered as CSV with a header or as Parquet, one file (or
folder) per table named after it. Every column is read as nullable text with
a declared schema, so nothing is inferred and nothing is cleaned on the way
in; typing and repair are the silver layer's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerhouse.sources.store import TableStore

# Columns of each raw source table, in delivered order.
RAW_COLUMNS: dict[str, list[str]] = {
    "payments": [
        "payment_id",
        "order_id",
        "user_id",
        "merchant_id",
        "country_code",
        "currency",
        "amount",
        "status",
        "payment_method",
        "created_at",
        "paid_at",
    ],
    "users": ["user_id", "country_code", "vip_level", "registered_at", "is_active"],
    "merchants": ["merchant_id", "merchant_name", "category", "country_code", "created_at", "is_active"],
    "currencies": ["currency_code", "currency_name", "to_usd_rate", "rate_strategy"],
    "currency_rates": ["currency_code", "rate_date", "to_usd_rate"],
}

SOURCES = tuple(RAW_COLUMNS)
# Stored tables are reused only while this stays the same. Raise it with every change of a rule that
# decides what a stored table holds.
RULES_VERSION = 3
# Sources whose size follows the business volume; the others are lookup tables.
GROWING_SOURCES = ("payments",)


def raw_schema(name: str) -> T.StructType:
    """The declared all-text schema of a raw source table."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[name]])


def source_path(store: TableStore, source_dir: str, name: str) -> tuple[str, str] | None:
    """(path, format) of a source table in `source_dir`, or None when it is missing."""
    base = source_dir.rstrip("/")
    for suffix, fmt in ((".parquet", "parquet"), (".csv", "csv")):
        path = f"{base}/{name}{suffix}"
        if store.exists(path):
            return path, fmt
    return None


def read_source(spark: SparkSession, path: str, fmt: str, name: str) -> DataFrame:
    """Read one source file with its declared text schema; empty CSV fields become NULL."""
    if fmt == "csv":
        return read_raw_csv(spark, path, raw_schema(name))
    return spark.read.schema(raw_schema(name)).parquet(path)


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A headered CSV file or folder as delivered: the columns of `schema` found by header name, else all with inferred types.

    Columns may come in any order; one that is missing is NULL. Empty fields become NULL; quoted
    fields may hold line breaks, and doubled quotes in them are read as one quote.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    found = reader.csv(path)
    fields = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    column = lambda f: F.nullif(F.col(f"`{f.name}`"), F.lit("")) if f.name in found.columns else F.lit(None).cast("string")
    return found.select(*[column(f).try_cast(f.dataType).alias(f.name) for f in fields])


def bronze_view(spark: SparkSession, store: TableStore, name: str) -> DataFrame:
    """The landed raw table of `name` as the temporary view bronze_<name>, unchanged."""
    df = store.read("raw", f"raw_{name}")
    df.createOrReplaceTempView(f"bronze_{name}")
    return df


def spread(df: DataFrame) -> DataFrame:
    """Spread a source read in fewer splits than the cluster has task slots.

    A file delivered as one large row group is read by a single task, which
    would then also do all of the parsing and map-side work of every later
    stage. One round-robin shuffle of that input lets the cluster share it.
    Large sources already come in many splits and are returned unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five source tables read straight from `source_dir` (no stored layer involved)."""
    store = TableStore(spark, source_dir)
    out = {}
    for name in SOURCES:
        found = source_path(store, source_dir, name)
        if found is None:
            raise FileNotFoundError(f"no source file for {name} in {source_dir}")
        df = read_source(spark, found[0], found[1], name)
        out[name] = spread(df) if name in GROWING_SOURCES else df
    return out


def source_fingerprint(store: TableStore, source_dir: str) -> str:
    """A short text that changes whenever any source file, or the rules for stored tables, change."""
    import hashlib

    parts = [str(RULES_VERSION)]
    for name in SOURCES:
        found = source_path(store, source_dir, name)
        parts.append(repr(store.file_signature(found[0]) if found else None))
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


LOAD_STATUS_SCHEMA = "table_name string, status string, row_count bigint"


def load_bronze(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Land each present source file unchanged as raw_<name>, replacing earlier loads.

    A missing file is skipped and its earlier raw table, if any, kept. Returns
    one row per source: table_name, status ('loaded' or 'skipped') and the
    row count now stored (NULL when skipped with no earlier table). Loading
    is one scan-and-write job per file, with no shuffle; rerunning on the
    same files stores the same tables.
    """
    report = []
    for name in SOURCES:
        table = f"raw_{name}"
        found = source_path(store, source_dir, name)
        if found is None:
            state = store.state("raw", table)
            count = state.get("rows") if store.is_complete("raw", table) else None
            report.append((table, "skipped", count))
            continue
        df = read_source(spark, found[0], found[1], name)
        df = spread(df) if name in GROWING_SOURCES else df
        store.write(df, "raw", table, inputs=repr(store.file_signature(found[0])))
        report.append((table, "loaded", store.state("raw", table)["rows"]))
    return spark.createDataFrame(report, LOAD_STATUS_SCHEMA)
