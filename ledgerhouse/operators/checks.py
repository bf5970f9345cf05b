"""Generic data checks. Each returns its violations; no rows means the check passes.

Checks that compare a large table with a lookup table first reduce the large
side to its distinct keys with counts (a partial aggregation), so only one
row per key is shuffled into the comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def check_unique(df: DataFrame, col: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of `col` seen more than once, with their counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where `col` is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str], count_name: str = "raw_rows") -> DataFrame:
    """Distinct non-NULL values outside `values`, compared as exact text, with row counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def missing_keys(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child keys absent from the parent, with the number of child rows carrying each.

    Both sides are reduced to distinct keys before the anti join, so its
    inputs are bounded by the key sets; Spark broadcasts a side only when its
    measured size is under the broadcast threshold.
    """
    keys = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
    parent_keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return keys.join(parent_keys, F.col(col) == F.col("_parent_key"), "left_anti")


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL `col` matches no parent `field`; NULL keys pass."""
    bad = missing_keys(child, col, parent, field).select(F.col(col).alias("_bad_key"))
    return child.join(bad, F.col(col) == F.col("_bad_key"), "left_semi")
