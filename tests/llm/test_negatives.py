"""Hard negatives against all scores, on made-up vectors."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from starforge.llm import negatives
from starforge.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, `row` string, `size` string, `v` string"


def plain(rows: list[tuple]) -> list[tuple]:
    usable = [
        (i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for at, (anchor, v, label) in enumerate(usable):
        if anchor % 5:
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(v, w)), i, other) for k, (i, w, other) in enumerate(usable) if k != at and len(w) == len(v)
        )
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near[:3], 1)]
    return sorted(found)


def test_negatives_equal_those_of_all_scores(spark, monkeypatch):
    rng = random.Random(8)
    vector = lambda size=4: [rng.choice([-0.5, 0.25, 0.5, 1.0, 1.5]) for _ in range(size)]
    rows = [(i, vector(), rng.randrange(3)) for i in range(1, 150)] + [(i, vector(3), 1) for i in range(150, 170)]
    rows += [rows[4], (5, vector(), 2), (200, None, 1), (205, [None, 1.0, 1.0, 1.0], 1), (210, [math.nan] * 4, 1)]
    rows += [(215, [math.inf] * 4, 1), (220, vector(), None), (None, vector(), 1), (225, [1e6, 1.0, -1e6, 1e6], 1), (230, [], 0), (231, [], 1), (232, [], 0)]
    table = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA).repartition(3)
    mine = lambda t: sorted(map(tuple, hard_negatives(t, F.col("vec_id") % 5 == 0).collect()))
    assert mine(table) == plain(rows)
    monkeypatch.setattr(negatives, "ROWS", 40)
    monkeypatch.setattr(negatives, "ANCHORS", 7)
    assert mine(table) == plain(rows)
    assert mine(table.limit(0)) == []
