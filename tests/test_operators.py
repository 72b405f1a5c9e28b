"""Operators against hand-derived cases and brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starforge.operators import graph
from starforge.operators.graph import connected_components, pagerank
from starforge.operators.keys import assign_surrogate_keys, global_row_number
from starforge.operators.merge import (
    DuplicateSourceKeyError, before_after, merge_full, merge_sync, merge_upsert,
)
from starforge.operators.reshape import expand_date_range, explode_bridge


@pytest.fixture()
def sides(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    source = spark.createDataFrame([(1, "a"), (2, None), (4, "d")], "k int, v string")
    return target, source


def _rows(df):
    return sorted((r.k, r.v) for r in df.collect())


def test_merges(sides):
    target, source = sides
    assert _rows(merge_upsert(target, source, ["k"])) == [(1, "a"), (2, None), (3, "c"), (4, "d")]
    assert _rows(merge_sync(target, source, ["k"])) == [(1, "a"), (2, "b"), (4, "d")]
    assert _rows(merge_full(target, source, ["k"], ["v"])) == [(1, "a"), (2, None), (4, "d")]
    report = sorted((r.k, r.action, r.old_v, r.new_v) for r in before_after(target, source, ["k"], ["v"]).collect())
    assert report == [(1, "UPDATE", "a", "a"), (2, "UPDATE", "b", None), (4, "INSERT", None, "d")]


def test_merge_rejects_duplicate_source_keys(spark, sides):
    target, _ = sides
    dup = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    with pytest.raises(DuplicateSourceKeyError):
        merge_upsert(target, dup, ["k"])


def test_empty_sync_source_empties_target(spark, sides):
    target, _ = sides
    empty = spark.createDataFrame([], "k int, v string")
    assert merge_sync(target, empty, ["k"]).count() == 0


def test_expand_date_range(spark):
    start = dt.datetime(2014, 1, 1)
    spans = [12, 3, 1, 0, -2, None]
    df = spark.createDataFrame(
        [(i, start, None if s is None else start + dt.timedelta(days=s)) for i, s in enumerate(spans)],
        "id int, o timestamp_ntz, d timestamp_ntz",
    )
    counts = dict(expand_date_range(df, "o", "d").groupBy("id").count().collect())
    assert [counts[i] for i in range(6)] == [13, 4, 2, 1, 1, 1]
    literal = dict(expand_date_range(df, "o", "d", literal=True).groupBy("id").count().collect())
    assert literal[0] == 7
    last = expand_date_range(df.filter("id = 1"), "o", "d").agg(F.max("day")).first()[0]
    assert last == start + dt.timedelta(days=3)


def test_global_row_number_is_gap_free(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("a"), F.col("id").alias("b")
    ).repartition(11)
    out = global_row_number(df, ["a", "b"], name="rid")
    ids = [r.rid for r in out.orderBy("rid").collect()]
    assert ids == list(range(1, 5001))
    ordered = [(r.a, r.b) for r in out.orderBy("rid").collect()]
    assert ordered == sorted(ordered)


def test_surrogate_keys_survive_reload(spark):
    first = spark.createDataFrame([("Unknown",), ("b",), ("c",)], "name string")
    order = [F.when(F.col("name") == "Unknown", 0).otherwise(1), F.col("name")]
    t1, hwm = assign_surrogate_keys(first, None, ["name"], "id", order)
    assert sorted((r.name, r.id) for r in t1.collect()) == [("Unknown", 1), ("b", 2), ("c", 3)]
    second = spark.createDataFrame([("Unknown",), ("a",), ("b",)], "name string")
    t2, hwm2 = assign_surrogate_keys(second, t1, ["name"], "id", order, hwm)
    assert sorted((r.name, r.id) for r in t2.collect()) == [("Unknown", 1), ("a", 4), ("b", 2)]
    third = spark.createDataFrame([("Unknown",), ("a",), ("d",)], "name string")
    t3, _ = assign_surrogate_keys(third, t2, ["name"], "id", order, hwm2)
    assert dict((r.name, r.id) for r in t3.collect())["d"] == 5


def test_bridge_trims_and_dedupes(spark):
    df = spark.createDataFrame([("u1", "a, b, a"), ("u2", "None"), ("u3", None), ("u4", " , c")],
                               "user_id string, friends string")
    got = sorted(tuple(r) for r in explode_bridge(df, "user_id", "friends", "friend_id").collect())
    assert got == [("u1", "a"), ("u1", "b"), ("u4", "c")]


def _brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = ["n{:03d}".format(i) for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [("n{:03d}".format(i), "n{:03d}".format(i + 1)) for i in range(60, 80)]  # a long path
    nd = spark.createDataFrame([(n,) for n in nodes], "id string")
    ed = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: (r.component, r.size) for r in connected_components(nd, ed, "id", "src", "dst").collect()}
    assert got == _brute_components(nodes, edges)


def test_pagerank_matches_power_iteration(spark):
    import numpy as np

    rng = random.Random(5)
    nodes = list(range(30))
    edges = sorted({(rng.randrange(30), rng.randrange(30)) for _ in range(70)} - {(i, i) for i in nodes})
    n = len(nodes)
    out = {i: [d for s, d in edges if s == i] for i in nodes}
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.full(n, 0.15 / n + 0.85 * sum(r[i] for i in nodes if not out[i]) / n)
        for s in nodes:
            for d in out[s]:
                nxt[d] += 0.85 * r[s] / len(out[s])
        r = nxt
    nd = spark.createDataFrame([(i,) for i in nodes], "id long")
    ed = spark.createDataFrame(edges, "src long, dst long")
    got = {row.id: row.rank for row in pagerank(nd, ed, "id", "src", "dst").collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for i in nodes:
        assert got[i] == pytest.approx(r[i], abs=1e-8)


def test_pagerank_rounds_hold_only_nodes_with_out_edges(spark, monkeypatch):
    kept, materialize = [], graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df: kept.append(materialize(df)) or kept[-1])
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "c"), ("b", "d"), ("b", "e")], "src string, dst string")
    got = pagerank(edges.select(F.col("src").alias("id")), edges, "id", "src", "dst", tol=0.05).collect()
    assert sorted(r.id for r in got) == list("abcde") and sum(r.rank for r in got) == pytest.approx(1.0)
    assert kept[-1].count() == 2
