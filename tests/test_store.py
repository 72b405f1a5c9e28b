"""Stored tables: appends, new columns, touched buckets and interrupted writes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starforge.operators.merge import merge_upsert
from starforge.sources.store import BUCKET, TableStore


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path))


def folders(store: TableStore, name: str) -> set[str]:
    return {f["path"] for f in store.record(name)["folders"]}


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_an_append_writes_its_own_rows_and_adds_columns(spark, store):
    store.write("t", spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string"), {"loads": 1})
    before = folders(store, "t")
    grown = store.append("t", spark.createDataFrame([(3.5, 3)], "size double, id int"), {"last": 3})
    assert grown.columns == ["id", "name", "size"]
    assert rows(grown) == [(1, "a", None), (2, "b", None), (3, None, 3.5)]
    assert before < folders(store, "t") and len(folders(store, "t")) == 2
    assert store.meta("t") == {"loads": 1, "last": 3}
    with pytest.raises(ValueError, match="other types in: id"):
        store.append("t", spark.createDataFrame([("x",)], "id string"))
    compact = store.compact("t")
    assert rows(compact) == rows(grown) and len(folders(store, "t")) == 1 and store.meta("t")["last"] == 3


def test_a_change_of_one_key_rewrites_one_bucket(spark, store):
    table = spark.range(500).select("id", F.lit("old").alias("value"))
    store.write("t", table, keys=["id"], buckets=16)
    before = folders(store, "t")
    change = spark.createDataFrame([(7, "new")], "id long, value string")
    merged = store.merge("t", change, lambda old, new: merge_upsert(old, new, ["id"]))
    assert rows(merged) == rows(table.filter("id <> 7").unionByName(change))
    assert len(before - folders(store, "t")) == 1 and len(before & folders(store, "t")) == 15
    same = folders(store, "t")
    assert rows(store.merge("t", change.limit(0), lambda old, new: old)) == rows(merged)
    assert folders(store, "t") == same


def test_a_write_that_stops_leaves_the_table_as_it_was(spark, store, monkeypatch):
    table = store.write("t", spark.range(3))
    failing = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception, match="stop"):
        store.append("t", failing)
    monkeypatch.setattr(TableStore, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        store.append("t", spark.range(9))
    monkeypatch.undo()
    assert rows(store.read("t")) == rows(table) == [(0,), (1,), (2,)]
    assert store.versions("t") == [1] and len(os.listdir(store.root + "/t/data")) == 3


def test_a_table_can_be_replaced_by_a_query_over_itself(spark, store):
    store.write("t", spark.range(10), keys=["id"])
    assert rows(store.write("t", store.read("t").filter("id > 7"))) == [(8,), (9,)]
    assert rows(store.write("t", store.read("t").limit(0), keys=["id"])) == []
    assert store.read("missing") is None and store.meta("missing") == {}


def test_dealt_rows_are_grouped_and_written_without_moving_again(spark, store):
    store.write("t", spark.range(50).withColumn("n", F.lit(1)), keys=["id"], buckets=4)
    plans = []

    def add(old, new):
        both = store.deal("t", old.unionByName(new)).groupBy(BUCKET, "id").agg(F.sum("n").cast("int").alias("n"))
        plans.append(both._jdf.queryExecution().sparkPlan().toString() + both._jdf.queryExecution().executedPlan().toString())
        return both.select("id", "n", BUCKET)

    merged = store.merge("t", spark.range(40, 60).withColumn("n", F.lit(1)), add)
    assert merged.columns == ["id", "n"]
    assert rows(merged) == sorted([(i, 2 if 40 <= i < 50 else 1) for i in range(60)], key=repr)
    assert plans[0].split("AdaptiveSparkPlan")[-1].count("Exchange hashpartitioning") == 1
