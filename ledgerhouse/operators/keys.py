"""Dense surrogate keys (1..N without gaps) in a given sort order, at any size.

A global ``row_number()`` over an unpartitioned window sends every row to a
single task, and ``monotonically_increasing_id`` alone leaves gaps. Instead:

1. Tag each row with a unique id taken from its input position, so that even
   a sort key shared by a third of all rows can be split across ranges.
2. Range-partition on (sort key, tag), sort within each range and record the
   range number and the row's position inside it. The result is staged
   (written once and read back), so the sampled range bounds are fixed.
3. Count rows per range: one small row per range.
4. Running totals of those counts give each range its starting offset; the
   offsets table has one row per range, so it is broadcast.
5. key = offset of the row's range + position inside it + 1.

Only the range shuffle moves the data; everything else is a map-side
projection or a tiny aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.sources.store import TableStore

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits
# Rows per range when the input size is known: one range is sorted by one task.
TARGET_ROWS_PER_RANGE = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def add_dense_key(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    store: TableStore,
    num_ranges: int | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Prepend `name`, numbering rows 1..N in `order_by` order (ascending, NULLs last).

    Rows equal in every `order_by` column get consecutive keys in an
    unspecified order; give enough columns to make the order total. The
    number of ranges is `num_ranges`; else, when the input size `rows` is
    known, enough ranges for about TARGET_ROWS_PER_RANGE rows each; else
    ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    if num_ranges is None:
        if rows is not None:
            num_ranges = max(1, -(-rows // TARGET_ROWS_PER_RANGE))
        else:
            num_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    order = [_col(c).asc_nulls_last() for c in order_by]
    staged = store.stage(
        df.withColumn("_input_pos", F.monotonically_increasing_id())
        .repartitionByRange(num_ranges, *order, F.col("_input_pos"))
        .sortWithinPartitions(*order, F.col("_input_pos"))
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_range_pos", F.monotonically_increasing_id())
        .drop("_input_pos"),
        f"dense-key-{name}",
    )
    offsets = (
        staged.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_range", "_offset")
    )
    position = F.col("_range_pos") - F.shiftleft(F.col("_range").cast("long"), _POSITION_BITS)
    return staged.join(F.broadcast(offsets), "_range").select(
        (F.col("_offset") + position + F.lit(1)).cast("long").alias(name), *columns
    )
