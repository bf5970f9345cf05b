"""Comparing the payments of two warehouses block by block.

Each warehouse stores its payments by created day, and a digest for each day and slice of payment_ids. Two warehouses
are compared by their digests first; single payments are read only for days that differ, and joined only for differing slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.plans.silver import SILVER_PAYMENT_COLUMNS
from ledgerhouse.sources.store import TableStore

PAYMENTS = ("compare", "payments_by_day")
DIGESTS = ("compare", "payment_digests")
SLICES = 256


def store_for_comparison(store: TableStore, payments: DataFrame) -> None:
    """Store silver payments by day together with their digests."""
    rows = payments.select(*SILVER_PAYMENT_COLUMNS, F.to_date("created_at").alias("day"), F.pmod(F.xxhash64("payment_id"), F.lit(SLICES)).cast("int").alias("slice"))
    stored = store.write(rows, *PAYMENTS, partition_by="day")
    # missing values are skipped by the hash, so which ones are missing is hashed too
    row = F.xxhash64(*SILVER_PAYMENT_COLUMNS, *[F.col(c).isNull() for c in SILVER_PAYMENT_COLUMNS])
    digests = stored.groupBy("day", "slice").agg(F.count("*").alias("n"), F.sum(row.cast("decimal(38,0)")).alias("digest"))
    store.write(digests, *DIGESTS, small=True)


def differing_payments(a: TableStore, b: TableStore) -> DataFrame:
    """Payments that only one of two warehouses holds, or whose other columns differ: ``difference`` and ``changed_columns``.

    Both were stored by :func:`store_for_comparison`. A payment whose created day differs is found in the blocks of both days.
    """
    digests = a.read(*DIGESTS).unionByName(b.read(*DIGESTS))
    blocks = digests.groupBy("day", "slice", "n", "digest").count().where("count = 1").select("day", "slice").distinct()
    blocks = a.stage(blocks, "differing-blocks")
    days = [r.day for r in blocks.select("day").distinct().collect()]  # calendar days
    slices = F.broadcast(blocks.select("slice").distinct())  # at most SLICES rows
    values = F.struct(*[c for c in SILVER_PAYMENT_COLUMNS if c != "payment_id"])
    rows = [s.read(*PAYMENTS, parts=days).join(slices, "slice", "left_semi").select("payment_id", values.alias(side)) for s, side in ((a, "a"), (b, "b"))]
    # one row for each payment_id of each store, so both meet without a join
    pairs = rows[0].unionByName(rows[1], allowMissingColumns=True).groupBy("payment_id").agg(F.max("a").alias("a"), F.max("b").alias("b"))
    names = [F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in SILVER_PAYMENT_COLUMNS if c != "payment_id"]
    difference = F.when(F.col("b").isNull(), "only_a").when(F.col("a").isNull(), "only_b").otherwise("changed")
    changed = F.when(difference == "changed", F.array_compact(F.array(*names))).otherwise(F.array().cast("array<string>"))
    found = pairs.select("payment_id", difference.alias("difference"), changed.alias("changed_columns"))
    return found.where("difference <> 'changed' or size(changed_columns) > 0")
