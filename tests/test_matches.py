"""The match warehouse on small staged rows built here (all names are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starforge.plans import matches as M
from starforge.sources.store import TableStore

STAGE_SCHEMA = (
    "division string, match_date string, home_team string, away_team string, "
    "full_time_home_goals int, full_time_away_goals int, full_time_result string, "
    "half_time_home_goals int, half_time_away_goals int, half_time_result string, referee string, "
    + ", ".join("{}_team_{} int".format(side, s) for side in ("home", "away") for s in M.STAT_NAMES)
    + ", season string, loaded_at timestamp_ntz"
)


def stage_rows(spark, rows):
    """rows: (date, home, away, ft, ht, referee[, loaded_at_day, home_corners])."""
    out = []
    for r in rows:
        date, home, away, ft, ht, ref = r[:6]
        day = r[6] if len(r) > 6 else 1
        corners = r[7] if len(r) > 7 else 5
        stats = [1, 1, 1, corners, 1, 0] + [2, 2, 2, 3, 2, 1]
        out.append(("L01", date, home, away, 1, 0, ft, 0, 0, ht, ref, *stats, "2000-01",
                    dt.datetime(2000, 9, day)))
    return spark.createDataFrame(out, STAGE_SCHEMA)


def masters(spark):
    return spark.createDataFrame(
        [("Stoke City", "Stoke"), ("Arsenal", "London"), ("Wolverhampton Wanderers", "Wolverhampton")],
        "team string, origin_location string",
    )


def test_season_standings_example(spark):
    stage = stage_rows(spark, [
        ("19/08/00", "Stoke", "Arsenal", "H", "D", "X"),
        ("26/08/00", "Wolves", "Stoke", "A", "A", "X"),
        ("02/09/00", "Arsenal", "Wolves", "D", "H", "X"),
        (None, "Stoke", "Wolves", "H", "H", "X"),
    ])
    # The master names one club "Wolves" through its short form, as an override would.
    master = masters(spark).withColumn(
        "team", F.when(F.col("team").startswith("Wolver"), F.lit("Wolves")).otherwise(F.col("team"))
    )
    referees = spark.createDataFrame([("Nora Quill",)], "referee_name string")
    model = M.MatchModel(stage, master, referees)
    got = {
        r.team: (r.ft_points, r.ht_points, r.games, r.ft_rank, r.ht_rank)
        for r in M.build_season_standings(model.fact_rows).filter("team <> 'Unknown'").collect()
    }
    assert got == {
        "Stoke City": (6, 4, 2, 1, 2),
        "Arsenal": (1, 4, 2, 2, 1),
        "Wolves": (1, 0, 2, 3, 3),
    }
    assert model.clean.count() == 3
    assert sorted(r.row_id for r in model.clean.collect()) == [1, 2, 3]
    fact = model.fact_rows
    assert fact.count() == 6
    assert fact.filter("referee_id = 1").count() == 6


def test_latest_version_wins_and_results_clean(spark):
    stage = stage_rows(spark, [
        ("19/08/00", "Stoke", "Arsenal", "h ", "D", "X", 1, 4),
        ("19/08/00", " stoke", "ARSENAL", "h", "D", "X", 3, 9),
        ("19/08/2000", "Arsenal", "Stoke", "Z", None, "X", 2, 1),
    ])
    clean = M.build_clean_matches(stage, M.build_team_name_conformance(stage, masters(spark)))
    rows = sorted((r.home_team, r.full_time_result, r.home_team_corners) for r in clean.collect())
    assert rows == [("Arsenal", None, 1), ("Stoke City", "H", 9)]


def test_team_conformance_rules(spark):
    stage = stage_rows(spark, [
        ("19/08/00", "arsenal", "Stoke", "H", "H", "X"),
        ("20/08/00", "Wolverhampton", "Zzz Rovers", "H", "H", "X"),
        ("21/08/00", "  ", None, "H", "H", "X"),
    ])
    conf = {r.raw_name: (r.team, r.method, r.score)
            for r in M.build_team_name_conformance(stage, masters(spark)).collect()}
    assert conf["arsenal"] == ("Arsenal", "exact", 100.0)
    assert conf["Stoke"] == ("Stoke City", "fuzzy", 100.0)
    assert conf["Wolverhampton"][0] == "Wolverhampton Wanderers"
    assert conf["Zzz Rovers"] == (None, None, None)
    assert set(conf) == {"arsenal", "Stoke", "Wolverhampton", "Zzz Rovers"}


def test_referee_cascade(spark):
    referees = spark.createDataFrame(
        [("Nora Quill",), ("Peter Hallam",), ("Mark Dolan",), ("Mira Dolan",), ("Ivy Dean",),
         ("sum",), (None,), ("Nora Quill ",)],
        "referee_name string",
    )
    clean_refs = M.build_clean_referees(referees)
    assert clean_refs.count() == 5
    raw = spark.createDataFrame(
        [("Nora Quill",), ("P Hallam?",), ("Quill",), ("P Hallma",), ("M Dolan",), ("I Deane",), ("Zzz",)],
        "raw_referee string",
    )
    got = {r.raw_referee: (r.referee_name, r.referee_surname, r.tier)
           for r in M.resolve_referees(raw, clean_refs).collect()}
    assert got == {
        "Nora Quill": ("Nora", "Quill", 1),
        "P Hallam?": ("Peter", "Hallam", 2),
        "Quill": ("Nora", "Quill", 3),
        "P Hallma": ("Peter", "Hallam", 4),
        "M Dolan": ("Mark", "Dolan", 4),
        "I Deane": ("Ivy", "Dean", 5),
        "Zzz": (None, None, None),
    }


def test_date_dimension_unknown_and_flags(spark):
    stage = stage_rows(spark, [("03/01/00", "Stoke", "Arsenal", "H", "D", "X")])
    model = M.MatchModel(stage, masters(spark), spark.createDataFrame([], "referee_name string"))
    dd = {r.calendar_date: r for r in model.date_dim.collect()}
    assert dd[dt.date(1900, 1, 1)].date_id == 1 and dd[dt.date(1900, 1, 1)].season == "Unknown"
    assert dd[dt.date(2000, 1, 1)].date_id == 2
    day = dd[dt.date(2000, 1, 3)]
    assert (day.is_match_date, day.season, day.calendar_week_day, day.calendar_week_day_name) == (
        1, "2000-01", 2, "Monday")
    assert len(dd) == 4


def results(spark, matches):
    """Both sides' rows of made-up matches (date, home, away, home goals, away goals)."""
    rows = [("L01", "2000-01", dt.date(2000, 9, day), h, a, hg, ag, "H" if hg > ag else "A" if ag > hg else "D")
            for day, h, a, hg, ag in matches]
    schema = ("division string, season string, match_date date, home_team string, away_team string, "
              "full_time_home_goals int, full_time_away_goals int, full_time_result string")
    frame = spark.createDataFrame(rows, schema)
    return M.build_team_results(frame.withColumns({
        "half_time_result": F.lit("D"), "half_time_home_goals": F.lit(0), "half_time_away_goals": F.lit(0)}))


def test_positions_after_each_match_date(spark):
    played = results(spark, [(1, "A", "B", 1, 0), (2, "C", "A", 2, 0), (3, None, "B", 0, 4)])
    rows = M.build_position_history(played).orderBy("match_date", "position").collect()
    by_day = {d: [(r.team, r.played, r.points, r.goal_difference) for r in rows if r.match_date.day == d] for d in (1, 2, 3)}
    assert by_day[1] == [("A", 1, 3, 1), ("B", 1, 0, -1)]
    assert by_day[2] == [("C", 1, 3, 2), ("A", 2, 3, -1), ("B", 1, 0, -1)]
    assert by_day[3] == [("B", 2, 3, 3), ("C", 1, 3, 2), ("A", 2, 3, -1)]
    last = {(r.team, r.position, r.points) for r in rows if r.match_date.day == 3}
    assert last == {(r.team, r.position, r.points) for r in M.build_league_table(played).collect()}


def test_curated_names_change_clubs(spark):
    stage = stage_rows(spark, [
        ("19/08/00", "Stoke", "Wol Wanderers", "H", "D", "X"),
        ("26/08/00", "Stoke ", "Stoke", "A", "A", "X"),
        ("27/08/00", "Arsenal", "Zzz", "A", "A", "X"),
    ])
    excluded = spark.createDataFrame([("Stoke",), ("Arsenal",)], "raw_name string")
    mappings = spark.createDataFrame(
        [("wol wanderers", "Wolverhampton Wanderers"), ("ARSENAL", "Stoke City")], "short_name string, team string")
    rows = M.build_override_impact(stage, masters(spark), excluded, mappings).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("Stoke", "Stoke City", None, 2), ("Wol Wanderers", None, "Wolverhampton Wanderers", 1)]


def test_reloading_one_store_changes_nothing(spark, tmp_path):
    stage = stage_rows(spark, [
        ("19/08/00", "Stoke", "Arsenal", "H", "D", "N Quill"),
        ("26/08/00", "Arsenal", "Zzz Rovers", "A", None, None),
    ])
    referees = spark.createDataFrame([("Nora Quill",)], "referee_name string")
    store = TableStore(spark, str(tmp_path))
    tables = ["clean_matches", "team_dimension", "referee_dimension", "match_dimension", "team_match_fact"]
    loads = []
    for _ in range(2):
        report = M.load_match_warehouse(M.MatchModel(stage, masters(spark), referees), store)
        loads.append([sorted(map(str, store.read(t).collect())) for t in tables] + [sorted(map(str, report.collect()))])
    assert loads[0] == loads[1]
    assert {(r.row_id, r.referee_name) for r in store.read("clean_matches").collect()} == {(1, "Nora"), (2, None)}
    assert [tuple(r) for r in store.read("team_dimension").orderBy("team_id").collect()] == [
        (1, "Unknown", "Unknown"), (2, "Arsenal", "London"), (3, "Stoke City", "Stoke")]
    pairings = {tuple(r) for r in spark.sql(M.PAIRING_RESULTS).collect()}
    assert pairings == {
        ("Stoke City", "Arsenal", "Draw", "Home", 1, 1, 3), ("Arsenal", "Stoke City", "Draw", "Home", 1, 1, 0),
        ("Arsenal", "Unknown", "Unknown", "Away", 1, 0, 0), ("Unknown", "Arsenal", "Unknown", "Away", 1, 0, 3)}
