"""Lasting changes in the level of daily GMV, by cutting each series into the segments that fit it best."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions import metrics as M

LEAST_DAYS = 7


def best_segments(values: list[int], least: int = LEAST_DAYS) -> list[int]:
    """Where the segments of a series begin.

    The squared deviations from each segment's mean, plus a penalty for each segment, are least in total. The penalty is ``2 v ln(n)`` with
    ``v`` half the mean squared difference between neighbours. Of equal totals the fewest segments win, then the earliest cuts. Segments
    have at least `least` values; a series of fewer than two such segments, or without any change, is one.
    """
    n = len(values)
    if n < 2 * least or min(values) == max(values):
        return [0]
    x = np.array(values, dtype=float)
    x = x - x.mean()
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    penalty = float(np.mean(np.diff(x) ** 2)) * math.log(n)
    close = 1e-9 * float(squares[-1])
    # the best cover of the days from each one on: cost, number of segments, and where the next begins
    cost, count, then = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    for begin in range(n - least, -1, -1):
        ends = np.arange(begin + least, n + 1)
        total = squares[ends] - squares[begin] - (sums[ends] - sums[begin]) ** 2 / (ends - begin) + penalty + cost[ends]
        ties = ends[total <= total.min() + close]
        end = min(ties, key=lambda e: (count[e], e))
        cost[begin], count[begin], then[begin] = total[end - begin - least], count[end] + 1, end
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(then[at])
    return starts


def gmv_change_points(payments: DataFrame, currencies: DataFrame, days: DataFrame) -> DataFrame:
    """Segments of days with one level of success GMV, for each country with dated successes.

    `days` is the calendar; days without successes count as 0. Days are summed before a country's series is put together, so a task
    holds one number for each day.
    """
    rates = F.broadcast(currencies.groupBy("currency_code").agg(F.max("to_usd_rate").alias("_rate")))  # one row for each currency
    paid = payments.where((F.col("status") == M.SUCCESS) & F.col("created_at").isNotNull()).join(rates, F.col("currency") == F.col("currency_code"), "left")
    cents = F.coalesce(M.convert_amount("amount", "_rate"), F.lit(0)) * 100
    daily = paid.groupBy("country_code", F.to_date("created_at").alias("day")).agg(F.sum(cents).cast("decimal(38,0)").cast("string").alias("cents"))
    span = days.select(F.min("date_day").alias("first"), F.max("date_day").alias("last")).first()

    def cut(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
        values = [0] * ((span.last - span.first).days + 1)
        for day, total in zip(series.day, series.cents):
            values[(day - span.first).days] = int(total)
        starts = best_segments(values)
        ends = [*starts[1:], len(values)]
        mean = [_rounded(Fraction(sum(values[a:b]), b - a)) / 100 for a, b in zip(starts, ends)]
        day = lambda i: span.first + dt.timedelta(days=i)
        return pd.DataFrame({"country_code": key[0], "start_day": map(day, starts), "end_day": [day(e - 1) for e in ends], "mean_gmv_usd": mean})

    return daily.groupBy("country_code").applyInPandas(cut, "country_code string, start_day date, end_day date, mean_gmv_usd double")


def _rounded(x: Fraction) -> int:
    """The nearest whole number, halves away from zero."""
    return int(abs(x) + Fraction(1, 2)) * (1 if x >= 0 else -1)
