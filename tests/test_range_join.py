"""Range joins against all pairs, on made-up dates, times and numbers."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from starforge.operators.range_join import overlap_join, range_join

KINDS = {
    "date": lambda n: dt.date(1969, 6, 1) + dt.timedelta(days=n),
    "timestamp_ntz": lambda n: dt.datetime(1969, 6, 1) + dt.timedelta(seconds=n * 0.75),
    "double": lambda n: n / 4 - 90,
    "long": lambda n: n - 300,
}


@pytest.mark.parametrize("kind", KINDS)
def test_points_and_overlaps_equal_those_of_all_pairs(spark, kind):
    rng, value = random.Random(6), KINDS[kind]
    spans = [(n, n + rng.choice([0, 1, 2, 7, 30, 365, 5000, -3])) for n in (rng.randrange(800) for _ in range(60))]
    intervals = [(i, value(a), value(b)) for i, (a, b) in enumerate(spans)] + [(98, None, value(3)), (99, value(3), None)]
    points = [(i, value(rng.randrange(900))) for i in range(200)] + [(300, None), (301, value(-9000)), (302, value(5))] * 2
    table = lambda rows, *names: spark.createDataFrame(rows, ", ".join("{} {}".format(n, "int" if i == 0 else kind) for i, n in enumerate(names)))
    right = table(intervals, "b", "start", "end")
    inside = lambda x, s, e: None not in (x, s, e) and s <= x <= e
    pairs = [(p, i) for p, x in points for i, s, e in intervals if inside(x, s, e)]
    lonely = [(p, None) for p, x in points if not any(inside(x, s, e) for _, s, e in intervals)]
    order = lambda rows: sorted(((r[0], r[1]) for r in rows), key=repr)
    left = table(points, "p", "at")
    assert order(range_join(left, right, "at", "start", "end").select("p", "b").collect()) == order(pairs)
    assert order(range_join(left, right, "at", "start", "end", "left").select("p", "b").collect()) == order(pairs + lonely)
    both = overlap_join(right, table(intervals, "c", "from", "to"), ("start", "end"), ("from", "to")).select("b", "c").collect()
    whole = [r for r in intervals if None not in r and r[1] <= r[2]]
    assert order(both) == order([(i, j) for i, s, e in whole for j, f, t in whole if s <= t and f <= e])
    assert range_join(left, right.limit(0), "at", "start", "end", "left").count() == len(points)
