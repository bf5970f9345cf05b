"""Segments of a series against trying every cut."""

import itertools
import math
import os
import random
from fractions import Fraction

from ledgerhouse import jobs
from ledgerhouse.plans.change_points import best_segments


def every_cut(values, least):
    n = len(values)
    if n < 2 * least:
        return [0]
    v = Fraction(sum((a - b) ** 2 for a, b in zip(values, values[1:])), 2 * (n - 1))
    best = None
    for k in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), k):
            edges = [0, *cuts, n]
            parts = [values[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= least:
                spread = sum(sum(x * x for x in p) - Fraction(sum(p) ** 2, len(p)) for p in parts)
                found = (round(float(spread) + 2 * float(v) * math.log(n) * (k + 1), 6), k, cuts)
                best = min(best or found, found)
    return [0, *best[2]]


def test_equals_trying_every_cut():
    rng = random.Random(4)
    for _ in range(150):
        levels = [rng.randrange(0, 60) for _ in range(rng.randrange(1, 5))]
        series = [level + rng.randrange(0, rng.choice([1, 4, 20])) for level in levels for _ in range(rng.randrange(2, 6))]
        assert best_segments(series, 3) == every_cut(series, 3)


def test_a_bad_day_is_no_new_level():
    assert best_segments([100, 101] * 10 + [0] + [100, 101] * 10) == [0]
    assert best_segments([100, 103] * 10 + [200, 204] * 10) == [0, 20]
    assert best_segments([5] * 40) == [0] and best_segments([1, 99] * 6) == [0]


def test_segments_cover_the_calendar(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    days = sorted(r.date_day for r in jobs.dim_date(spark, source).collect())
    gmv = {}
    for r in jobs.daily_country_gmv(spark, source).collect():
        gmv[r.country_code, r.date_day] = float(r.gmv_usd or 0)
    by_country = {}
    for r in jobs.gmv_change_points(spark, source).collect():
        by_country.setdefault(r.country_code, []).append(r)
    for country, rows in by_country.items():
        rows.sort(key=lambda r: r.start_day)
        covered = [d for r in rows for d in days if r.start_day <= d <= r.end_day]
        assert covered == days and all((r.end_day - r.start_day).days >= 6 for r in rows)
        for r in rows:
            inside = [gmv.get((country, d), 0) for d in days if r.start_day <= d <= r.end_day]
            assert abs(r.mean_gmv_usd - sum(inside) / len(inside)) < 0.006
