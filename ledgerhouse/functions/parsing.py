"""Strict, non-failing parsers for raw text columns.

Raw tables hold every value as delivered text. These helpers turn that text
into typed columns without ever failing a task: anything that does not match
the accepted shape becomes NULL. They are plain Column expressions, so they
stay inside whole-stage code generation and never depend on the session time
zone or ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
INTEGER_TEXT = r"^[+-]?\d+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_timestamp_text(c: Column | str) -> Column:
    """True when the text has the 'yyyy-MM-dd HH:mm:ss' shape (or 'T' in the middle)."""
    return _col(c).rlike(TIMESTAMP_TEXT)


def parse_timestamp(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss' as a zoneless timestamp; anything else NULL.

    The shape test rejects dates alone, fractions and zones; the cast then
    rejects impossible values such as month 13 or '0000-00-00'.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def parse_date(c: Column | str) -> Column:
    """'yyyy-MM-dd' as a date; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number (sign, digits, one point)."""
    return F.trim(_col(c)).rlike(DECIMAL_TEXT)


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Trimmed decimal text rounded half away from zero to `scale` places.

    Text that is not a plain decimal number, or does not fit the precision,
    gives NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def parse_int(c: Column | str) -> Column:
    """Trimmed whole number in digits with an optional sign; anything else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_flag(c: Column | str) -> Column:
    """True for '1' or 'true' (any case, trimmed); everything else, NULL included, false."""
    return F.coalesce(F.lower(F.trim(_col(c))).isin("1", "true"), F.lit(False))
