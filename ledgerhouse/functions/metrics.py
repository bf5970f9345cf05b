"""Business metric expressions shared by every mart.

Each metric is one Column expression, so every mart computes GMV, refunds and
rates the same way and Spark can evaluate all of them in one partial
aggregation pass.

Definitions:
  * GMV is the USD amount of 'success' payments; refund amount is the USD
    amount of 'refunded' payments; net GMV is their difference. Rows of other
    statuses add 0, so a group with no matching row gives 0, while a NULL USD
    amount is skipped.
  * Success and failure rates divide by all payments, pending included; the
    refund rate divides by successful payments, so it can exceed 1.
  * Rates are fractions rounded half away from zero to 4 places; money is
    rounded to 2; a zero denominator gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four cleaned payment statuses.
SUCCESS = "success"
PENDING = "pending"
FAILED = "failed"
REFUNDED = "refunded"
STATUSES = (SUCCESS, PENDING, FAILED, REFUNDED)

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"
RATE = "decimal(18,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x: Column, places: int) -> Column:
    """Round a double half away from zero at `places` decimals.

    Scaling first rounds the binary value actually held, so 57/800 gives
    0.0712 rather than the 0.0713 that rounding its shortest decimal text
    would give.
    """
    scale = float(10**places)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def ratio(numerator: Column | str, denominator: Column | str, places: int = 4) -> Column:
    """numerator / denominator as a double rounded half away from zero; NULL on a zero denominator."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return round_half_away(F.try_divide(num, F.when(den != 0, den)), places)


def count_status(status: str, status_col: str = "status") -> Column:
    """Number of rows with the given cleaned status."""
    return F.count_if(F.col(status_col) == F.lit(status))


def sum_amount_if(status: str, amount_col: str = "amount_usd", status_col: str = "status") -> Column:
    """Sum of the amount over rows with the given status; other rows add 0, NULL amounts are skipped."""
    return F.sum(F.when(F.col(status_col) == F.lit(status), F.col(amount_col)).otherwise(F.lit(0)))


def money_sum(c: Column) -> Column:
    """A money aggregate as decimal(38,2), rounded half away from zero."""
    return F.round(c, 2).cast(MONEY_SUM)


def gmv(amount_col: str = "amount_usd") -> Column:
    return money_sum(sum_amount_if(SUCCESS, amount_col))


def refund_amount(amount_col: str = "amount_usd") -> Column:
    return money_sum(sum_amount_if(REFUNDED, amount_col))


def convert_amount(amount: Column | str, rate: Column | str) -> Column:
    """amount * rate rounded half away from zero to the cent; NULL if either is NULL or it overflows."""
    return F.round(_col(amount) * _col(rate), 2).try_cast(MONEY)


def growth(current: Column | str, previous: Column | str, places: int = 4) -> Column:
    """(current - previous) / previous as a rounded fraction; NULL when previous is NULL or 0."""
    cur, prev = _col(current), _col(previous)
    return ratio(cur - prev, prev, places)
