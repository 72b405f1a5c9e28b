"""Reloads of the match fact and appends to the history, on made-up rows."""

from __future__ import annotations

from collections import Counter

from starforge.operators.keys import number_within
from starforge.plans.match_loads import FACT, HISTORY, append_load, reload_fact
from starforge.plans.matches import READABLE_FACT_COLUMNS
from starforge.sources.store import TableStore

COLUMNS = ["season", "team", "corners"]


def fact(spark, rows):
    """Fact rows of season, team and corners; the other columns are NULL."""
    df = spark.createDataFrame(rows, "season string, team string, corners int")
    return df.selectExpr(*[c if c in COLUMNS else "CAST(NULL AS STRING) AS " + c for c in READABLE_FACT_COLUMNS])


def test_a_reload_touches_only_rows_that_changed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = [("s1", "A", 1), ("s1", "A", 1), ("s1", "A", 1), ("s1", "B", None), ("s2", "A", 4), ("s3", "", 5), ("s3", None, 5)]
    second = [("s1", "A", 1), ("s1", "A", 1), ("s1", "B", 2), ("s2", "A", 4), ("s2", "A", 4), ("s3", None, 5), ("s3", "", 5)]
    reload_fact(store, fact(spark, first))
    before = {r.fact_id: tuple(r[c] for c in COLUMNS) for r in store.read(FACT).collect()}
    folders = {f["path"] for f in store.record(FACT)["folders"]}
    assert sorted(before) == list(range(1, 8))
    report = reload_fact(store, fact(spark, second)).collect()
    actions = Counter((r.action, *(r[c] for c in COLUMNS)) for r in report)
    assert actions == Counter({
        ("kept", "s1", "A", 1): 2, ("deleted", "s1", "A", 1): 1, ("deleted", "s1", "B", None): 1, ("inserted", "s1", "B", 2): 1,
        ("kept", "s2", "A", 4): 1, ("inserted", "s2", "A", 4): 1, ("kept", "s3", "", 5): 1, ("kept", "s3", None, 5): 1,
    })
    assert all(before[r.fact_id] == tuple(r[c] for c in COLUMNS) for r in report if r.action != "inserted")
    assert sorted(r.fact_id for r in report if r.action == "inserted") == [8, 9]
    stored = {r.fact_id: tuple(r[c] for c in COLUMNS) for r in store.read(FACT).collect()}
    assert Counter(stored.values()) == Counter(second)
    after = {f["path"] for f in store.record(FACT)["folders"]}
    assert len(folders & after) == 1  # season s3 was not written again
    assert {r.action for r in reload_fact(store, fact(spark, second)).collect()} == {"kept"}
    assert {f["path"] for f in store.record(FACT)["folders"]} == after
    assert {r.fact_id for r in store.read(FACT).collect()} == set(stored)


def test_the_history_takes_each_load_once_and_gains_its_columns(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    old = spark.createDataFrame([("a",), ("a",)], "team string")
    new = spark.createDataFrame([("b", 3)], "team string, corners int")
    append_load(store, old, "one")
    append_load(store, new, "two")
    history = append_load(store, old, "one")
    assert Counter(map(tuple, history.collect())) == Counter([(1, "a", None), (1, "a", None), (2, "b", 3)])
    assert len(store.versions(HISTORY)) == 2


def test_rows_are_numbered_within_groups_of_any_size(spark):
    rows = [(g, i) for g, n in (("big", 400), ("small", 2), (None, 3)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i int").repartition(7)
    got = sorted(((r.g, r.i, r.n) for r in number_within(df, ["g"], ["i"], "n").collect()), key=repr)
    assert got == sorted(((g, i, i + 1) for g, i in rows), key=repr)
