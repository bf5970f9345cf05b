"""Lookup joins of a large fact-side table against a dimension, safe under skew.

Strategy, chosen from measured sizes rather than assumptions:

* A dimension whose row count is at most ``broadcast_max_rows`` is broadcast:
  no shuffle of the large side at all.
* A larger dimension is joined by shuffle. Before that, a small sample of the
  large side's join key finds hot keys (a single merchant may hold a large
  share of all payments). Rows with a hot key are joined against a broadcast
  of only the dimension rows for those keys, whose count is checked first;
  all other rows take the ordinary shuffle join. Hot keys therefore never
  pile up in one shuffle partition, and the union of the two parts is
  exactly the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast limit for dimension tables, in rows. Dimensions are narrow
# projections (a key and a few attributes), so this is a few hundred MB at most.
BROADCAST_MAX_ROWS = 2_000_000
# A key is hot when the sample suggests it holds at least this share of rows.
HOT_KEY_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 17


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when `df` has at most `max_rows` rows (counted without collecting rows)."""
    return df.limit(max_rows + 1).count() <= max_rows


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE, fraction: float = SAMPLE_FRACTION) -> list:
    """Keys that hold at least `share` of `df`'s rows, estimated from a sample.

    At most 1/share keys can qualify, so the list collected to the driver is
    bounded no matter how large `df` is.
    """
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=SAMPLE_SEED)
    counts = sample.groupBy(key).count()
    total = sample.count()
    if total == 0:
        return []
    threshold = max(2, int(total * share))
    return [r[0] for r in counts.where(F.col("count") >= threshold).limit(int(1 / share) + 1).collect()]


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "left",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    dim_rows: int | None = None,
) -> DataFrame:
    """Join `dim` onto `fact` where fact[fact_key] == dim[dim_key] (left or inner).

    `dim_key` is dropped from the output; every other dim column is added.
    Repeated dimension keys multiply fact rows, as an equi-join does. When
    the dimension's row count is already known (`dim_rows`, for example from
    the completion record of a stored table), it is the size check and no
    count job runs.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner' joins")
    renamed = dim.withColumnRenamed(dim_key, "_lookup_key")
    cond = F.col(fact_key) == F.col("_lookup_key")

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, cond, how).drop("_lookup_key")

    small = dim_rows <= broadcast_max_rows if dim_rows is not None else is_small(dim, broadcast_max_rows)
    if small:
        return join(fact, F.broadcast(renamed))

    hot = hot_keys(fact, fact_key)
    hot_dim = renamed.where(F.col("_lookup_key").isin(hot)) if hot else None
    if not hot or not is_small(hot_dim, broadcast_max_rows):
        return join(fact, renamed)
    is_hot = F.col(fact_key).isNull() | F.col(fact_key).isin(hot)  # NULL keys match nothing and needn't be shuffled
    hot_part = join(fact.where(is_hot), F.broadcast(hot_dim))
    cold_part = join(fact.where(~is_hot), renamed.where(~F.col("_lookup_key").isin(hot)))
    return hot_part.unionByName(cold_part)
