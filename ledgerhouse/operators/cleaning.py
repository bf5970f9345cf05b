"""Reusable cleaning operators: deduplicate, standardize, coerce, map enums, repair time order.

Every operator takes and returns a DataFrame and only adds Column
expressions, so consecutive cleaning steps fuse into one projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.operators.joins import BROADCAST_MAX_ROWS
from ledgerhouse.sources.store import TableStore


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dedup_earliest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Keep one row per key: the first in `order_by` (ascending, NULLs last).

    Rows with NULL keys form one group per NULL combination, as in SQL
    grouping. The window is a top-1 per key, which Spark evaluates with a
    group limit on both sides of the shuffle: each map task forwards at most
    one row per key it holds, so a key repeated millions of times costs one
    row of shuffle per task instead of all of its copies. Give enough
    `order_by` columns to make the winner deterministic; `dropDuplicates`
    would keep an arbitrary copy.
    """
    order = [_col(c).asc_nulls_last() for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_dedup_rank", F.row_number().over(w)).where(F.col("_dedup_rank") == 1).drop("_dedup_rank")


def dedup_few_repeats(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    store: TableStore,
    max_repeats: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The rows of `dedup_earliest`, for a table in which most keys come once.

    A first pass over the keys alone finds those that come more than once. Only their rows are
    shuffled and sorted; all others stay where they are. With more than `max_repeats` repeated keys, every
    row is shuffled. `df` is read three times, so it should be a stored table or files.
    """
    key = F.xxhash64(*keys)
    repeated = store.stage(df.groupBy(key.alias("_key")).count().where("count > 1").select("_key"), "repeated-keys")
    if repeated.count() > max_repeats:
        return dedup_earliest(df, keys, order_by)
    rows = lambda how: df.join(F.broadcast(repeated), key == F.col("_key"), how)
    return rows("left_anti").unionByName(dedup_earliest(rows("left_semi"), keys, order_by))


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL, empty or all-space text; otherwise the trimmed text."""
    t = F.trim(_col(c))
    return F.when(t != F.lit(""), t)


def standardize_text(c: Column | str, case: str | None = None, default: str | None = None) -> Column:
    """Trim and optionally upper- or lower-case a text column.

    With a default, NULL or blank text becomes the default; without one,
    NULL stays NULL and blank text becomes the empty string.
    """
    t = F.trim(_col(c))
    if case == "upper":
        t = F.upper(t)
    elif case == "lower":
        t = F.lower(t)
    elif case is not None:
        raise ValueError(f"case must be 'upper', 'lower' or None, not {case!r}")
    if default is not None:
        t = F.coalesce(F.when(t != F.lit(""), t), F.lit(default))
    return t


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL, empty or only spaces."""
    return F.coalesce(F.trim(_col(c)) == F.lit(""), F.lit(True))


def coerce(parsed: Column, default=None) -> Column:
    """A parsed column with a default for what did not parse."""
    return parsed if default is None else F.coalesce(parsed, F.lit(default))


def normalize_enum(raw: Column | str, mapping: Mapping[str, Sequence[str]], default: str) -> Column:
    """Map the trimmed, lower-cased value onto a closed set of labels.

    `mapping` gives for each label the input spellings that produce it; any
    other value, NULL included, becomes `default`.
    """
    key = F.lower(F.trim(_col(raw)))
    expr = None
    for label, spellings in mapping.items():
        cond = key.isin(*spellings)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def changed(new: Column | str, old: Column | str) -> Column:
    """Null-safe 'value changed' flag: true unless both are equal or both NULL."""
    return ~_col(new).eqNullSafe(_col(old))


def repair_time_order(start: Column | str, end: Column | str) -> tuple[Column, Column]:
    """Return (repaired end, flag) for an end time that must not precede its start.

    An end before the start is set to the start and flagged. A NULL end stays
    NULL with flag false; a NULL start with an end gives a NULL flag.
    """
    s, e = _col(start), _col(end)
    repaired = F.when(e < s, s).otherwise(e)
    flag = F.when(e.isNull(), F.lit(False)).otherwise(e < s)
    return repaired, flag
