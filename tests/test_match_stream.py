"""The clean match table under arriving rows, on made-up matches."""

from __future__ import annotations

from datetime import datetime

from starforge.plans.matches import build_team_name_conformance, conform_matches, latest_versions
from starforge.sources.store import TableStore
from starforge.streaming.jobs import match_clean_handler

TEXTS = ["division", "match_date", "home_team", "away_team", "full_time_result"]


def stage(spark, folder, rows):
    """Staged rows of the texts above and the hour of loading; the other columns are NULL."""
    df = spark.createDataFrame([(*r[:-1], datetime(2020, 1, 1, r[-1])) for r in rows], ", ".join(c + " string" for c in TEXTS) + ", loaded_at timestamp_ntz")
    known = spark.read.parquet(folder + "/sf0.001/match_stage.parquet").schema
    return df.selectExpr(*[f.name if f.name in df.columns else "CAST(NULL AS {0}) AS {1}".format(f.dataType.simpleString(), f.name) for f in known])


FIRST = [
    ("E0", "01/02/2020", "Leeds", "York", "H", 1), ("E0", "01/02/2020", "Leeds", "York", "H", 1), (None, "01/02/2020", "York", None, "D", 1),
    ("E0", "01/02/2020", " leeds", "York ", "A", 2), ("E1", "no date", "Leeds", "York", "H", 1), ("E1", "05/02/2020", "Nowhere", "York", "x", 1),
]
SECOND = [(None, "01/02/2020", "York", None, "A", 3), ("E0", "01/02/2020", "Leeds", "York", "D", 4), ("E1", None, "Leeds", "York", "H", 3), ("E1", "06/02/2020", "", "Leeds", "H", 3)]


def test_each_batch_looks_its_buckets_up_once(spark, data_dir, tmp_path, monkeypatch):
    master = spark.createDataFrame([("Leeds", "Leeds"), ("York", "York")], "team string, origin_location string")
    store = TableStore(spark, str(tmp_path))
    looked, own = [], store.buckets_of
    monkeypatch.setattr(store, "buckets_of", lambda name, rows: looked.append(name) or own(name, rows))
    handle = match_clean_handler(store, master)
    undated = [r for r in SECOND if r[1] in (None, "no date")]
    for epoch, rows in enumerate([FIRST, SECOND, undated]):
        looked.clear()
        handle(stage(spark, data_dir, rows), epoch)
        assert len(looked) == 1
    handle(stage(spark, data_dir, FIRST), 2)  # a batch that comes again is skipped
    every = stage(spark, data_dir, FIRST + SECOND)
    expected = conform_matches(every, build_team_name_conformance(every, master))
    found = store.read("clean_matches")
    assert sorted(map(str, found.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))
    assert found.count() == 4


def test_stored_versions_are_not_grouped_again(spark, data_dir):
    rows = stage(spark, data_dir, FIRST)
    versions = latest_versions(rows).withColumnRenamed("__date", "match_day").localCheckpoint()
    names = spark.createDataFrame([("Leeds", "Leeds", "Leeds")], "raw_name string, team string, origin_location string")
    once = conform_matches(versions, names, "match_day")
    assert "Aggregate" not in once._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(str, once.collect())) == sorted(map(str, conform_matches(rows, names).collect()))
