"""Football match warehouse: staged result rows to a team-per-match star.

Stages, each a DataFrame function:

* ``team_fuzzy_pairs`` / ``team_name_conformance``: map the raw club names
  found in the staged rows to the master list, exactly or by fuzzy score.
* ``clean_matches``: typed, conformed, de-duplicated rows with a gap-free id.
* ``clean_referees`` / ``resolve_referees``: the referee master and a
  five-tier cascade resolving the free-text referee column.
* dimensions (team, referee, result, venue, date, match) with an Unknown
  member, and ``team_match_fact`` with two rows per match.
* reports: season standings, league tables, head-to-head records, referee
  discipline and season bounds.

The functions taking ``(spark, root)`` read the staged tables from the
folder ``root`` and return the result DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.dates import date_names, date_parts, parse_day_first_date
from starforge.functions.fuzzy import fuzzy_match_lateral
from starforge.functions.text import last_token, split_person_name, strip_last_token
from starforge.operators.fuzzy_join import candidate_pairs, fuzzy_pairs
from starforge.operators.keys import assign_surrogate_keys, global_row_number, rank_within
from starforge.operators.range_join import overlap_join, range_join
from starforge.operators.reshape import unpivot_roles
from starforge.session import materialize, read_table, run_dir
from starforge.sources.store import TableStore

UNKNOWN = "Unknown"
UNKNOWN_DATE = _dt.date(1900, 1, 1)
CALENDAR_START = _dt.date(2000, 1, 1)
# Raw team names pass to the master list when their fuzzy score exceeds this.
TEAM_THRESHOLD = 80.0
# Referee tier 4 needs a score above this; tier 5 this score or more.
REFEREE_THRESHOLD = 80.0

# Result codes with their dimension ids and labels, Unknown first.
RESULTS = [(1, "U", "Unknown"), (2, "H", "Home"), (3, "D", "Draw"), (4, "A", "Away")]
# Venue codes with their dimension ids and labels, Unknown first.
VENUES = [(1, "U", "Unknown"), (2, "H", "Home"), (3, "A", "Away")]

STAT_NAMES = ["shots", "shots_on_target", "fouls_committed", "corners", "yellow_cards", "red_cards"]

CLEAN_COLUMNS = [
    "row_id", "division", "season", "match_date", "home_team", "away_team",
    "home_team_origin_location", "away_team_origin_location",
    "full_time_home_goals", "full_time_away_goals", "full_time_result",
    "half_time_home_goals", "half_time_away_goals", "half_time_result", "referee",
    *["home_team_" + s for s in STAT_NAMES], *["away_team_" + s for s in STAT_NAMES],
    "loaded_at",
]


# ---------------------------------------------------------------- team names

def raw_team_names(stage: DataFrame) -> DataFrame:
    """Distinct non-empty home or away names, trimmed, case kept: ``raw_name``."""
    names = stage.select(F.trim("home_team").alias("raw_name")).union(
        stage.select(F.trim("away_team").alias("raw_name"))
    )
    return names.filter(F.col("raw_name").isNotNull() & (F.col("raw_name") != "")).distinct()


def build_team_fuzzy_pairs(stage: DataFrame, master: DataFrame) -> DataFrame:
    """Pairs (raw_name, team, score) with score(strip(raw), strip(team)) > 80."""
    return score_team_names(raw_team_names(stage), master)


def score_team_names(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Fuzzy pairs for the names in ``raw.raw_name`` against the master clubs."""
    raw = raw.withColumn("__a", strip_last_token("raw_name"))
    teams = master.select("team").distinct().withColumn("__b", strip_last_token("team"))
    pairs = fuzzy_pairs(raw, teams, "__a", "__b", TEAM_THRESHOLD)
    return pairs.select("raw_name", "team", "score")


def build_team_name_conformance(
    stage: DataFrame, master: DataFrame, exclusions: DataFrame | None = None, mappings: DataFrame | None = None
) -> DataFrame:
    """One row per raw name: the chosen master club, how it was chosen and its score.

    Curated inputs are optional.  Names in ``exclusions`` (``raw_name``) take no fuzzy match.
    ``mappings`` (``short_name``, ``team``; case ignored) name the club of names left without one.
    """
    raw = raw_team_names(stage)
    m = master.select("team", "origin_location")
    exact = (
        raw.join(m, F.lower(raw.raw_name) == F.lower(m.team))
        .groupBy("raw_name")
        .agg(F.min("team").alias("team"))
        .withColumn("method", F.lit("exact"))
        .withColumn("score", F.lit(100.0))
    )
    unresolved = raw.join(exact.select("raw_name"), "raw_name", "left_anti")
    if exclusions is not None:
        unresolved = unresolved.join(exclusions.select("raw_name"), "raw_name", "left_anti")
    fuzzy = score_team_names(unresolved, master)
    best = (
        fuzzy.groupBy("raw_name")
        .agg(F.min_by(F.struct("team", "score"), F.struct(-F.col("score"), F.col("team"))).alias("b"))
        .select("raw_name", "b.team", "b.score")
        .withColumn("method", F.lit("fuzzy"))
    )
    chosen = exact.select("raw_name", "team", "method", "score").unionByName(
        best.select("raw_name", "team", "method", "score")
    )
    if mappings is not None:
        manual = (
            raw.join(chosen.select("raw_name"), "raw_name", "left_anti")
            .join(mappings, F.lower("raw_name") == F.lower("short_name"))
            .groupBy("raw_name")
            .agg(F.min("team").alias("team"))
            .withColumns({"method": F.lit("manual"), "score": F.lit(None).cast("double")})
        )
        chosen = chosen.unionByName(manual)
    return (
        raw.join(chosen, "raw_name", "left")
        .join(m, "team", "left")
        .select("raw_name", "team", "origin_location", "method", "score")
    )


def build_best_team_candidates(stage: DataFrame, master: DataFrame) -> DataFrame:
    """Per raw name, every master tied at its highest score and how many there are.

    Candidate texts are stored and scored by the SQL table function ``fuzzy_match``.
    """
    raw = raw_team_names(stage).withColumn("__a", strip_last_token("raw_name"))
    teams = master.select("team").distinct().withColumn("__b", strip_last_token("team"))
    texts = materialize(candidate_pairs(raw, teams, "__a", "__b", TEAM_THRESHOLD))
    scored = fuzzy_match_lateral(texts, "__a", "__b").filter(F.col("score") > TEAM_THRESHOLD)
    pairs = raw.join(scored, "__a").join(teams, "__b")
    w = Window.partitionBy("raw_name")
    return (
        pairs.withColumn("__top", F.max("score").over(w))
        .filter(F.col("score") == F.col("__top"))
        .withColumn("candidates", F.count(F.lit(1)).over(w))
        .select("raw_name", "team", "score", "candidates")
    )


def build_override_impact(
    stage: DataFrame, master: DataFrame, exclusions: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Raw names whose club changes under the curated inputs, and the staged rows that hold them."""
    automatic = build_team_name_conformance(stage, master)
    curated = build_team_name_conformance(stage, master, exclusions, mappings)
    changed = automatic.select("raw_name", F.col("team").alias("automatic_team")).join(
        curated.select("raw_name", F.col("team").alias("curated_team")), "raw_name"
    ).filter(~F.col("automatic_team").eqNullSafe(F.col("curated_team")))
    both = F.array_distinct(F.array(F.trim("home_team"), F.trim("away_team")))
    rows = stage.select(F.explode(both).alias("raw_name")).groupBy("raw_name").agg(
        F.count(F.lit(1)).alias("match_rows")
    )
    return changed.join(rows, "raw_name").select("raw_name", "automatic_team", "curated_team", "match_rows")


# ------------------------------------------------------------- clean matches

def latest_versions(stage: DataFrame) -> DataFrame:
    """Dated staged rows, one per match: the version with the latest ``loaded_at``.

    A match is a division, a parsed date and both raw team names (trimmed,
    case ignored, NULL equal to NULL).  Uses an aggregation, so partial
    aggregation absorbs a match sent very many times.
    """
    dated = stage.withColumn("__date", parse_day_first_date("match_date")).filter(
        F.col("__date").isNotNull()
    )
    key = [
        F.col("division"),
        F.col("__date"),
        F.lower(F.trim("home_team")).alias("__hk"),
        F.lower(F.trim("away_team")).alias("__ak"),
    ]
    other = [c for c in stage.columns if c != "loaded_at"]
    latest = dated.groupBy(*key).agg(
        F.max(F.struct(F.col("loaded_at"), *[F.col(c) for c in other])).alias("__v")
    )
    return latest.select("__date", "__v.*")


def clean_result_code(c) -> Column:
    """Trim and upper-case a result code; anything but H, D or A becomes NULL."""
    code = F.upper(F.trim(c))
    return F.when(code.isin("H", "D", "A"), code)


def conform_matches(stage: DataFrame, conformance: DataFrame, date: str | None = None) -> DataFrame:
    """Typed, conformed, de-duplicated match rows, for reports that need no ``row_id``.

    Rows that went through ``latest_versions`` before are not grouped again: ``date`` names their parsed date.
    """
    rows = stage.withColumnRenamed(date, "__date") if date else latest_versions(stage)
    conf = conformance.select("raw_name", "team", "origin_location")
    home = conf.select(
        F.col("raw_name").alias("__hraw"), F.col("team").alias("__home"),
        F.col("origin_location").alias("home_team_origin_location"),
    )
    away = conf.select(
        F.col("raw_name").alias("__araw"), F.col("team").alias("__away"),
        F.col("origin_location").alias("away_team_origin_location"),
    )
    return (
        rows.join(home, F.trim(rows.home_team) == home.__hraw, "left")
        .join(away, F.trim(rows.away_team) == away.__araw, "left")
        .withColumn("home_team", F.col("__home"))
        .withColumn("away_team", F.col("__away"))
        .withColumn("match_date", F.col("__date"))
        .withColumn("full_time_result", clean_result_code("full_time_result"))
        .withColumn("half_time_result", clean_result_code("half_time_result"))
        .select(*[c for c in CLEAN_COLUMNS if c != "row_id"])
    )


def build_clean_matches(stage: DataFrame, conformance: DataFrame) -> DataFrame:
    """Conformed match rows numbered 1..N (``row_id``) by date and teams.

    All other columns break ties, so that a rerun numbers every row alike.
    """
    matches = conform_matches(stage, conformance)
    order = ["match_date", "home_team", "away_team"]
    ties = [c for c in matches.columns if c not in order]
    return global_row_number(matches, [*order, *ties], name="row_id").select(*CLEAN_COLUMNS)


# ------------------------------------------------------------------ referees

def build_clean_referees(referees: DataFrame) -> DataFrame:
    """Referee master: drop NULL, blank and ``sum`` rows, split at the last space."""
    names = referees.select(F.trim("referee_name").alias("__n")).filter(
        F.col("__n").isNotNull() & (F.col("__n") != "") & (F.lower("__n") != "sum")
    )
    split = names.select(split_person_name("__n").alias("p"))
    return split.select("p.name", "p.surname").distinct()


def build_referee_fuzzy_pairs(stage: DataFrame, referees: DataFrame) -> DataFrame:
    """Pairs of raw referee text and master whose surname scores > 80 on the last word."""
    raw = (
        stage.select(F.trim("referee").alias("raw_referee"))
        .filter(F.col("raw_referee").isNotNull())
        .distinct()
        .withColumn("__tok", last_token("raw_referee"))
    )
    masters = build_clean_referees(referees)
    pairs = fuzzy_pairs(masters, raw, "surname", "__tok", REFEREE_THRESHOLD)
    return pairs.select(
        "raw_referee", F.col("name").alias("referee_name"),
        F.col("surname").alias("referee_surname"), "score",
    )


def _unique_master_keys(masters: DataFrame, key: Column) -> DataFrame:
    return (
        masters.groupBy(key.alias("__k"))
        .agg(F.count(F.lit(1)).alias("__n"), F.min(F.struct("name", "surname")).alias("__m"))
        .filter("__n = 1")
        .select("__k", "__m.name", "__m.surname")
    )


def resolve_referees(raw: DataFrame, masters: DataFrame) -> DataFrame:
    """Resolve ``raw.raw_referee`` texts to masters ``(name, surname)`` in five tiers.

    1. equal to ``name surname``; 2. without ``?``, equal to ``initial
    surname`` held by one master only; 3. without ``?``, equal to a surname
    held by one master only; 4. ``score(surname, last word) > 80``;
    5. ``score(initial + surname, first letter + last word) >= 80``.
    Equality ignores case.  Tiers 1-3 are equi-joins computed side by
    side; a text takes the first of them that resolves it.  Only texts they
    leave unresolved are scored in tier 4, and only those tier 4 leaves in
    tier 5, so fuzzy scoring is spent on the few texts that need it.  The
    small sets of remaining texts are stored between tiers.  In the fuzzy
    tiers the best score wins, ties going to the master first by name,
    then surname.
    """
    r = raw.select("raw_referee").distinct().withColumns(
        {
            "__full": F.lower("raw_referee"),
            "__clean": F.lower(F.replace(F.col("raw_referee"), F.lit("?"), F.lit(""))),
        }
    )
    m = masters.select("name", "surname")

    def tier_rows(df: DataFrame, tier: int, score: Column) -> DataFrame:
        return df.select("raw_referee", "name", "surname", F.lit(tier).alias("tier"),
                         score.alias("score"))

    def best(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy("raw_referee")
            .agg(F.min(F.struct("tier", -F.col("score"), "name", "surname")).alias("__m"))
            .select("raw_referee", "__m.name", "__m.surname", "__m.tier")
        )

    t1 = tier_rows(
        r.join(m, r.__full == F.lower(F.concat(m.name, F.lit(" "), m.surname))), 1, F.lit(100.0)
    )
    by_initial = _unique_master_keys(
        m, F.lower(F.concat(F.substring("name", 1, 1), F.lit(" "), F.col("surname")))
    )
    t2 = tier_rows(r.join(by_initial, r.__clean == by_initial.__k), 2, F.lit(100.0))
    by_surname = _unique_master_keys(m, F.lower("surname"))
    t3 = tier_rows(r.join(by_surname, r.__clean == by_surname.__k), 3, F.lit(100.0))
    exact = materialize(best(t1.unionByName(t2).unionByName(t3)))

    rest = materialize(r.select("raw_referee").join(exact, "raw_referee", "left_anti").withColumn(
        "__tok", last_token("raw_referee")
    ))
    t4 = materialize(best(tier_rows(fuzzy_pairs(m, rest, "surname", "__tok", REFEREE_THRESHOLD), 4,
                                    F.col("score"))))
    rest5 = rest.join(t4, "raw_referee", "left_anti").select("raw_referee").withColumn(
        "__b", F.concat(F.substring("raw_referee", 1, 1), last_token("raw_referee"))
    )
    m5 = m.withColumn("__a", F.concat(F.substring("name", 1, 1), F.col("surname")))
    t5 = best(tier_rows(fuzzy_pairs(m5, rest5, "__a", "__b", REFEREE_THRESHOLD, inclusive=True),
                        5, F.col("score")))
    resolved = exact.unionByName(t4).unionByName(t5)
    return r.select("raw_referee").join(resolved, "raw_referee", "left").select(
        "raw_referee",
        F.col("name").alias("referee_name"),
        F.col("surname").alias("referee_surname"),
        "tier",
    )


def build_referee_name_resolution(clean: DataFrame, masters: DataFrame) -> DataFrame:
    """Resolution of each distinct trimmed raw referee text of the clean matches."""
    raw = clean.select(F.trim("referee").alias("raw_referee")).filter(
        F.col("raw_referee").isNotNull()
    )
    return resolve_referees(raw, masters)


# ---------------------------------------------------------------- dimensions

def _with_unknown_first(rows: DataFrame, key: str, order: list[str], unknown: dict) -> DataFrame:
    numbered = global_row_number(rows, order, name=key, start=2)
    spark = rows.sparkSession
    unknown_row = spark.createDataFrame([tuple(unknown.values())], rows.schema).withColumn(
        key, F.lit(1).cast("long")
    )
    both = numbered.unionByName(unknown_row)
    return both.withColumn(key, F.col(key).cast("int")).select(key, *rows.columns)


def build_team_dimension(clean: DataFrame) -> DataFrame:
    """Unknown plus each conformed club of the clean matches; ids by team order."""
    teams = clean.select(
        F.col("home_team").alias("team"), F.col("home_team_origin_location").alias("origin_location")
    ).union(
        clean.select(
            F.col("away_team").alias("team"), F.col("away_team_origin_location").alias("origin_location")
        )
    ).filter(F.col("team").isNotNull()).distinct()
    return _with_unknown_first(
        teams, "team_id", ["team"], {"team": UNKNOWN, "origin_location": UNKNOWN}
    )


def build_referee_dimension(masters: DataFrame) -> DataFrame:
    """Unknown plus each clean referee; ids by name, then surname."""
    rows = masters.select(
        F.col("name").alias("referee_name"), F.col("surname").alias("referee_surname")
    ).distinct()
    return _with_unknown_first(
        rows, "referee_id", ["referee_name", "referee_surname"],
        {"referee_name": UNKNOWN, "referee_surname": UNKNOWN},
    )


def build_result_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RESULTS, "result_id int, result_code string, result string")


def build_venue_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(VENUES, "venue_id int, venue_code string, venue string")


def build_season_bounds(clean: DataFrame) -> DataFrame:
    """Earliest and latest match date and the match count of each season."""
    return clean.groupBy("season").agg(
        F.min("match_date").alias("season_start_date"),
        F.max("match_date").alias("season_finish_date"),
        F.count(F.lit(1)).alias("matches"),
    )


def build_date_dimension(clean: DataFrame) -> DataFrame:
    """Calendar from 2000-01-01 to the last match date plus the Unknown day.

    Each day belongs to the season whose bounds enclose it; two seasons that overlap are an error.
    """
    spark = clean.sparkSession
    bounds = materialize(build_season_bounds(clean).drop("matches"))
    last = bounds.agg(F.max("season_finish_date")).first()[0]
    others = bounds.select(*[F.col(c).alias("other_" + c) for c in bounds.columns])
    both = overlap_join(bounds, others, ("season_start_date", "season_finish_date"), ("other_season_start_date", "other_season_finish_date"))
    clash = both.filter("season < other_season").limit(1).collect()
    if clash:
        raise ValueError("the bounds of seasons {} and {} overlap".format(clash[0]["season"], clash[0]["other_season"]))
    if last is None or last < CALENDAR_START:
        days = spark.createDataFrame([], "calendar_date date")
    else:
        days = spark.range(1).select(
            F.explode(F.sequence(F.lit(CALENDAR_START), F.lit(last))).alias("calendar_date")
        )
    match_days = clean.select(F.col("match_date").alias("calendar_date")).distinct().withColumn(
        "is_match_date", F.lit(1)
    )
    parts = date_parts("calendar_date")
    names = date_names("calendar_date")
    cal = (
        range_join(days, bounds, "calendar_date", "season_start_date", "season_finish_date", "left")
        .join(match_days, "calendar_date", "left")
        .select(
            (F.datediff("calendar_date", F.lit(CALENDAR_START)) + 2).cast("int").alias("date_id"),
            "calendar_date",
            parts["year"].alias("calendar_year"),
            parts["month"].alias("calendar_month"),
            parts["day"].alias("calendar_day"),
            parts["week_day"].alias("calendar_week_day"),
            names["month_name"].alias("calendar_month_name"),
            names["week_day_name"].alias("calendar_week_day_name"),
            F.coalesce("season", F.lit(UNKNOWN)).alias("season"),
            F.coalesce("season_start_date", F.lit(UNKNOWN_DATE)).alias("season_start_date"),
            F.coalesce("season_finish_date", F.lit(UNKNOWN_DATE)).alias("season_finish_date"),
            F.coalesce("is_match_date", F.lit(0)).alias("is_match_date"),
        )
    )
    unknown = spark.createDataFrame(
        [(1, UNKNOWN_DATE, 1900, 1, 1, 1, UNKNOWN, UNKNOWN, UNKNOWN, UNKNOWN_DATE, UNKNOWN_DATE, 0)],
        cal.schema,
    )
    return unknown.unionByName(cal)


def build_match_dimension(clean: DataFrame) -> DataFrame:
    """One row per clean match: id, date, ``Home vs Away`` label, season and division."""
    return clean.select(
        F.col("row_id").alias("match_id"),
        "match_date",
        F.concat("home_team", F.lit(" vs "), "away_team").alias("match"),
        "season",
        "division",
    )


# ---------------------------------------------------------------------- fact

def _points(code: Column, win: str, loss: str) -> Column:
    return (
        F.when(code == win, 3).when(code == "D", 1).when(code == loss, 0)
    ).cast("int")


def side_results(me: str, them: str, win: str, loss: str) -> dict[str, Column]:
    """Teams, points and goals of a match as one side sees them."""
    return {
        "team": F.coalesce(F.col(me + "_team"), F.lit(UNKNOWN)),
        "opposition": F.coalesce(F.col(them + "_team"), F.lit(UNKNOWN)),
        "half_time_points": _points(F.col("half_time_result"), win, loss),
        "full_time_points": _points(F.col("full_time_result"), win, loss),
        "half_time_goals": F.col("half_time_" + me + "_goals"),
        "full_time_goals": F.col("full_time_" + me + "_goals"),
        "opposition_full_time_goals": F.col("full_time_" + them + "_goals"),
    }


def build_team_results(matches: DataFrame) -> DataFrame:
    """Two rows per match, one for each side: all that standings and league tables need."""
    return unpivot_roles(
        matches,
        ["division", "season", "match_date",
         F.coalesce("full_time_result", F.lit("U")).alias("full_time_result")],
        {"H": side_results("home", "away", "H", "A"), "A": side_results("away", "home", "A", "H")},
        role_col="venue_code",
    )


def build_fact_rows(
    clean: DataFrame,
    resolution: DataFrame,
    team_dim: DataFrame,
    referee_dim: DataFrame,
    date_dim: DataFrame,
) -> DataFrame:
    """Two rows per clean match with dimension keys *and* readable values.

    ``team_match_fact`` keeps the keys; the reports and the warehouse view
    use the readable columns without joining the dimensions back.
    """
    team_ids = team_dim.select("team", "team_id")
    ref = resolution.select("raw_referee", "referee_name", "referee_surname")
    ref_ids = referee_dim.select("referee_name", "referee_surname", "referee_id")
    dates = date_dim.filter(F.col("date_id") > 1).select(
        F.col("calendar_date").alias("match_date"), F.col("date_id").alias("match_date_id")
    )
    res = {code: rid for rid, code, _ in RESULTS}
    base = (
        clean.join(ref, F.trim(clean.referee) == ref.raw_referee, "left")
        .join(ref_ids, ["referee_name", "referee_surname"], "left")
        .join(team_ids.select(F.col("team").alias("home_team"), F.col("team_id").alias("__hid")),
              "home_team", "left")
        .join(team_ids.select(F.col("team").alias("away_team"), F.col("team_id").alias("__aid")),
              "away_team", "left")
        .join(dates, "match_date", "left")
        .withColumns(
            {
                "referee_id": F.coalesce("referee_id", F.lit(1)).cast("int"),
                "match_date_id": F.coalesce("match_date_id", F.lit(1)).cast("int"),
                "__hid": F.coalesce("__hid", F.lit(1)).cast("int"),
                "__aid": F.coalesce("__aid", F.lit(1)).cast("int"),
                "full_time_result_id": F.coalesce(
                    _code_id(F.col("full_time_result"), res), F.lit(1)).cast("int"),
                "half_time_result_id": F.coalesce(
                    _code_id(F.col("half_time_result"), res), F.lit(1)).cast("int"),
                "referee": F.coalesce(
                    F.concat("referee_name", F.lit(" "), "referee_surname"), F.lit(UNKNOWN)),
            }
        )
    )

    def side(me: str, them: str, venue_id: int, code: str, win: str, loss: str) -> dict:
        out = {
            "venue_id": F.lit(venue_id).cast("int"),
            "venue": F.lit("Home" if code == "H" else "Away"),
            "fact_id": (F.col("row_id") * 2 - (1 if code == "H" else 0)).cast("long"),
            "team_id": F.col("__" + me[0] + "id"),
            "opposition_team_id": F.col("__" + them[0] + "id"),
            **side_results(me, them, win, loss),
        }
        for s in STAT_NAMES:
            out[s] = F.col(me + "_team_" + s)
        return out

    ids = [
        F.col("row_id").alias("match_id"), "match_date_id", "referee_id",
        "half_time_result_id", "full_time_result_id", "match_date", "season", "division",
        "referee",
        F.coalesce("full_time_result", F.lit("U")).alias("full_time_result"),
        F.coalesce("half_time_result", F.lit("U")).alias("half_time_result"),
    ]
    return unpivot_roles(
        base,
        ids,
        {
            "H": side("home", "away", 2, "H", "H", "A"),
            "A": side("away", "home", 3, "A", "A", "H"),
        },
        role_col="venue_code",
    )


def _code_id(code: Column, ids: dict) -> Column:
    out = None
    for k, v in ids.items():
        out = F.when(code == k, v) if out is None else out.when(code == k, v)
    return out


FACT_COLUMNS = [
    "fact_id", "match_id", "match_date_id", "team_id", "venue_id", "opposition_team_id",
    "referee_id", "half_time_result_id", "full_time_result_id", "half_time_points",
    "full_time_points", "half_time_goals", "full_time_goals", "corners", "fouls_committed",
    "shots", "shots_on_target", "yellow_cards", "red_cards",
]

READABLE_FACT_COLUMNS = [
    "match_date", "season", "division", "team", "opposition", "venue", "referee",
    "full_time_result", "half_time_result", "full_time_points", "half_time_points",
    "full_time_goals", "half_time_goals", "corners", "fouls_committed", "shots",
    "shots_on_target", "yellow_cards", "red_cards",
]


class MatchModel:
    """The conformed clean layer, dimensions and fact of one set of staged rows.

    Building it once and reading several results from it lets the clean
    rows and dimensions be computed (and checkpointed) a single time.
    """

    def __init__(self, stage: DataFrame, master: DataFrame, referees: DataFrame | None = None):
        self.spark = stage.sparkSession
        self.stage = stage
        self.master = master
        self.referee_list = referees
        self._cache: dict = {}

    def _get(self, name, build, keep: bool = False):
        """Build a stage once; ``keep`` stores small stages that several others read."""
        if name not in self._cache:
            df = build()
            self._cache[name] = materialize(df) if keep else df
        return self._cache[name]

    @property
    def conformance(self) -> DataFrame:
        return self._get(
            "conformance", lambda: build_team_name_conformance(self.stage, self.master), keep=True
        )

    @property
    def matches(self) -> DataFrame:
        """Conformed match rows; the numbered ones where those are stored already."""
        if "clean" in self._cache:
            return self._cache["clean"]
        return self._get("matches", lambda: conform_matches(self.stage, self.conformance))

    @property
    def team_results(self) -> DataFrame:
        return build_team_results(self.matches)

    @property
    def clean(self) -> DataFrame:
        return self._get("clean", lambda: build_clean_matches(self.stage, self.conformance))

    @property
    def referees(self) -> DataFrame:
        return self._get("referees", lambda: build_clean_referees(self.referee_list))

    @property
    def resolution(self) -> DataFrame:
        return self._get(
            "resolution", lambda: build_referee_name_resolution(self.matches, self.referees),
            keep=True,
        )

    @property
    def team_dim(self) -> DataFrame:
        return self._get("team_dim", lambda: build_team_dimension(self.matches))

    @property
    def referee_dim(self) -> DataFrame:
        return self._get("referee_dim", lambda: build_referee_dimension(self.referees))

    @property
    def date_dim(self) -> DataFrame:
        return self._get("date_dim", lambda: build_date_dimension(self.matches), keep=True)

    @property
    def fact_rows(self) -> DataFrame:
        return self._get(
            "fact_rows",
            lambda: build_fact_rows(
                self.clean, self.resolution, self.team_dim, self.referee_dim, self.date_dim
            ),
        )


def team_rows(clean: DataFrame) -> DataFrame:
    """Distinct conformed clubs of the clean matches with their origin."""
    return clean.select(
        F.col("home_team").alias("team"), F.col("home_team_origin_location").alias("origin_location")
    ).union(
        clean.select(
            F.col("away_team").alias("team"), F.col("away_team_origin_location").alias("origin_location")
        )
    ).filter(F.col("team").isNotNull()).distinct()


def merge_team_dimension(
    existing: DataFrame | None, clean: DataFrame, high_water: int | None = None
) -> tuple[DataFrame, int]:
    """Merge the clubs of ``clean`` into a stored team dimension, keeping keys stable.

    Clubs already present keep their id and origin, absent clubs (except
    Unknown) are deleted, and new clubs get ids after the largest id ever
    issued, in team order.  Returns the dimension and the new high-water mark.
    """
    spark = clean.sparkSession
    unknown = spark.createDataFrame([(UNKNOWN, UNKNOWN)], "team string, origin_location string")
    rows = unknown.unionByName(team_rows(clean))
    order = [F.when(F.col("team") == UNKNOWN, 0).otherwise(1), F.col("team")]
    table, hwm = assign_surrogate_keys(rows, existing, ["team"], "team_id", order, high_water)
    return table.withColumn("team_id", F.col("team_id").cast("int")).select(
        "team_id", "team", "origin_location"
    ), hwm


# ------------------------------------------------------------------- reports

def build_season_standings(results: DataFrame) -> DataFrame:
    """Points, games and full- and half-time ranks per division, season and team."""
    totals = results.groupBy("division", "season", "team").agg(
        F.coalesce(F.sum("full_time_points"), F.lit(0)).cast("long").alias("ft_points"),
        F.coalesce(F.sum("half_time_points"), F.lit(0)).cast("long").alias("ht_points"),
        F.count(F.lit(1)).alias("games"),
    )
    ranked = rank_within(
        totals,
        ["division", "season"],
        {
            "ft_rank": [F.col("ft_points").desc(), F.col("team")],
            "ht_rank": [F.col("ht_points").desc(), F.col("team")],
        },
    )
    return ranked.select(
        "division", "season", "team", "ft_points", "ht_points", "games",
        F.col("ft_rank").cast("int"), F.col("ht_rank").cast("int"),
    )


def _counted(results: DataFrame) -> DataFrame:
    """Results that count in a league table: those of known teams with a full-time result."""
    return results.filter((F.col("team") != UNKNOWN) & (F.col("full_time_result") != "U"))


def build_league_table(results: DataFrame) -> DataFrame:
    """Played, won, drawn, lost, goals and points per team with its table position."""
    rows = _counted(results)
    won = F.col("full_time_points") == 3
    drawn = F.col("full_time_points") == 1
    lost = F.col("full_time_points") == 0
    t = rows.groupBy("division", "season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(won, 1)).alias("won"),
        F.count(F.when(drawn, 1)).alias("drawn"),
        F.count(F.when(lost, 1)).alias("lost"),
        F.coalesce(F.sum("full_time_goals"), F.lit(0)).cast("long").alias("goals_for"),
        F.coalesce(F.sum("opposition_full_time_goals"), F.lit(0)).cast("long").alias("goals_against"),
    )
    t = t.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against")).withColumn(
        "points", F.col("won") * 3 + F.col("drawn")
    )
    w = Window.partitionBy("division", "season").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(), "team"
    )
    return t.withColumn("position", F.row_number().over(w).cast("int")).select(
        "division", "season", "team", "played", "won", "drawn", "lost", "goals_for",
        "goals_against", "goal_difference", "points", "position",
    )


def build_position_history(results: DataFrame) -> DataFrame:
    """Each team's totals and position in its league after every match date of a season.

    A team enters on its first match date and stays in the table on days it doesn't play.
    """
    rows, league = _counted(results), ["division", "season"]
    totals = {
        "played": F.count(F.lit(1)),
        "points": F.sum("full_time_points"),
        "goals_for": F.sum("full_time_goals"),
        "goals_against": F.sum("opposition_full_time_goals"),
    }
    days = rows.groupBy(*league, "team", "match_date").agg(*[v.alias(k) for k, v in totals.items()])
    teams = days.groupBy(*league, "team").agg(F.min("match_date").alias("__first"))
    dates = days.select(*league, "match_date").distinct()
    # A league has a few dozen teams and at most a year of dates, so this stays as large as the result.
    table = teams.join(dates, league).filter(F.col("match_date") >= F.col("__first"))
    so_far = Window.partitionBy(*league, "team").orderBy("match_date")
    table = table.join(days, [*league, "team", "match_date"], "left").select(
        *league, "match_date", "team",
        *[F.sum(F.coalesce(k, F.lit(0))).over(so_far).cast("long").alias(k) for k in totals],
    ).withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    order = [F.col(c).desc() for c in ("points", "goal_difference", "goals_for")]
    place = F.row_number().over(Window.partitionBy(*league, "match_date").orderBy(*order, "team"))
    return table.select(
        *league, "match_date", "team", "played", "points", "goal_difference", "goals_for",
        place.cast("int").alias("position"),
    )


def build_head_to_head(clean: DataFrame) -> DataFrame:
    """All-time record of each pair of clubs that met, named in code-point order."""
    known = clean.filter(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    home_is_a = F.col("home_team") <= F.col("away_team")
    res = F.col("full_time_result")
    a_won = F.when(home_is_a, res == "H").otherwise(res == "A")
    b_won = F.when(home_is_a, res == "A").otherwise(res == "H")
    hg = F.coalesce("full_time_home_goals", F.lit(0))
    ag = F.coalesce("full_time_away_goals", F.lit(0))
    return (
        known.select(
            F.least("home_team", "away_team").alias("team_a"),
            F.greatest("home_team", "away_team").alias("team_b"),
            a_won.alias("__aw"), b_won.alias("__bw"), (res == "D").alias("__d"),
            F.when(home_is_a, hg).otherwise(ag).alias("__ag"),
            F.when(home_is_a, ag).otherwise(hg).alias("__bg"),
        )
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("meetings"),
            F.count(F.when(F.col("__aw"), 1)).alias("team_a_wins"),
            F.count(F.when(F.col("__bw"), 1)).alias("team_b_wins"),
            F.count(F.when(F.col("__d"), 1)).alias("draws"),
            F.sum("__ag").cast("long").alias("team_a_goals"),
            F.sum("__bg").cast("long").alias("team_b_goals"),
        )
    )


def build_referee_discipline(clean: DataFrame, resolution: DataFrame) -> DataFrame:
    """Matches, yellow and red cards per resolved referee and season."""
    ref = resolution.select(
        "raw_referee",
        F.concat("referee_name", F.lit(" "), "referee_surname").alias("__ref"),
    )
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    rows = clean.join(ref, F.trim(clean.referee) == ref.raw_referee, "left").select(
        F.coalesce("__ref", F.lit(UNKNOWN)).alias("referee"),
        "season",
        (z("home_team_yellow_cards") + z("away_team_yellow_cards")).alias("__y"),
        (z("home_team_red_cards") + z("away_team_red_cards")).alias("__r"),
    )
    return (
        rows.groupBy("referee", "season")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("__y").cast("long").alias("yellow_cards"),
            F.sum("__r").cast("long").alias("red_cards"),
        )
        .withColumn("yellow_per_match", F.col("yellow_cards") / F.col("matches"))
    )


# ------------------------------------------------- entry points over a folder

def _model(spark: SparkSession, root: str) -> MatchModel:
    return MatchModel(
        read_table(spark, root, "match_stage"),
        read_table(spark, root, "team_master"),
        read_table(spark, root, "referee_list"),
    )


def _new_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, run_dir(spark, "match_warehouse"))


def team_fuzzy_pairs(spark: SparkSession, root: str) -> DataFrame:
    return build_team_fuzzy_pairs(read_table(spark, root, "match_stage"), read_table(spark, root, "team_master"))


def team_name_conformance(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).conformance


def best_team_candidates(spark: SparkSession, root: str) -> DataFrame:
    return build_best_team_candidates(read_table(spark, root, "match_stage"), read_table(spark, root, "team_master"))


def clean_matches(spark: SparkSession, root: str) -> DataFrame:
    """Publish the clean match table in a fresh store and return it as stored."""
    return _new_store(spark).write("clean_matches", _model(spark, root).clean)


def clean_referees(spark: SparkSession, root: str) -> DataFrame:
    return build_clean_referees(read_table(spark, root, "referee_list"))


def referee_fuzzy_pairs(spark: SparkSession, root: str) -> DataFrame:
    return build_referee_fuzzy_pairs(read_table(spark, root, "match_stage"), read_table(spark, root, "referee_list"))


def referee_name_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Publish the clean match table with its resolved referees; return how each text was resolved."""
    model = _model(spark, root)
    publish_resolved_matches(model, _new_store(spark))
    return model.resolution


def team_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Merge the clubs into the team dimension of a fresh store and return it as stored."""
    return publish_team_dimension(_model(spark, root).matches, _new_store(spark))


def referee_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).referee_dim


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).date_dim


def match_dimension(spark: SparkSession, root: str) -> DataFrame:
    return build_match_dimension(_model(spark, root).clean)


def season_bounds(spark: SparkSession, root: str) -> DataFrame:
    return build_season_bounds(_model(spark, root).matches)


def team_match_fact(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).fact_rows.select(*FACT_COLUMNS)


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    return build_season_standings(_model(spark, root).team_results)


def league_table_detail(spark: SparkSession, root: str) -> DataFrame:
    return build_league_table(_model(spark, root).team_results)


def league_position_history(spark: SparkSession, root: str) -> DataFrame:
    return build_position_history(_model(spark, root).team_results)


def head_to_head_records(spark: SparkSession, root: str) -> DataFrame:
    return build_head_to_head(_model(spark, root).matches)


def referee_season_discipline(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return build_referee_discipline(m.matches, m.resolution)


# ------------------------------------------------------------------ the job

def publish_resolved_matches(model: MatchModel, store: TableStore) -> DataFrame:
    """Replace the clean match table by the clean rows with the names of their resolved referees."""
    clean = model.clean  # stored first, so that the referees are read from it
    resolved = model.resolution.select("raw_referee", "referee_name", "referee_surname")
    rows = clean.join(resolved, F.trim(clean.referee) == F.col("raw_referee"), "left")
    return store.write("clean_matches", rows.drop("raw_referee"))


def publish_team_dimension(matches: DataFrame, store: TableStore) -> DataFrame:
    """Merge the clubs of ``matches`` into the stored team dimension; known clubs keep their ids."""
    known = store.meta("team_dimension").get("high_water")
    teams, high_water = merge_team_dimension(store.read("team_dimension"), matches, known)
    return store.write("team_dimension", teams, {"high_water": high_water})


def load_match_warehouse(model: MatchModel, store: TableStore) -> DataFrame:
    """Run the whole match load into ``store`` and return readable fact rows.

    Replaces the clean match and clean referee tables; merges the team and
    referee dimensions so stored keys survive (new members get keys after
    the highest ever issued); writes result, venue, date and match
    dimensions and the team match fact; publishes reporting views.  On
    unchanged input a rerun reproduces every table and key.
    """
    spark = model.spark
    publish_resolved_matches(model, store)
    store.write("clean_referees", model.referees)
    teams = publish_team_dimension(model.clean, store)
    ref_rows = spark.createDataFrame([(UNKNOWN, UNKNOWN)], "referee_name string, referee_surname string")
    ref_rows = ref_rows.unionByName(model.referees.select(
        F.col("name").alias("referee_name"), F.col("surname").alias("referee_surname")))
    ref_meta = store.meta("referee_dimension")
    refs, ref_hwm = assign_surrogate_keys(
        ref_rows, store.read("referee_dimension"), ["referee_name", "referee_surname"], "referee_id",
        [F.when(F.col("referee_name") == UNKNOWN, 0).otherwise(1), F.col("referee_name"),
         F.col("referee_surname")],
        ref_meta.get("high_water"),
    )
    refs = store.write("referee_dimension", refs.withColumn("referee_id", F.col("referee_id").cast("int")),
                       {"high_water": ref_hwm})
    store.write("result_dimension", build_result_dimension(spark))
    store.write("venue_dimension", build_venue_dimension(spark))
    dates = store.write("date_dimension", model.date_dim)
    store.write("match_dimension", build_match_dimension(model.clean))
    for name in ("team_dimension", "referee_dimension", "result_dimension", "venue_dimension",
                 "date_dimension", "match_dimension"):
        store.read(name).createOrReplaceTempView(name)
    fact = build_fact_rows(model.clean, model.resolution, teams, refs, dates)
    store.write("team_match_fact", fact.select(*FACT_COLUMNS))
    for name, (table, columns) in ROLE_VIEWS.items():
        store.read(table).withColumnsRenamed(columns).createOrReplaceTempView(name)
    return spark.sql(TEAM_MATCH_REPORT_VIEW)


# Views that show a dimension in one role of the fact: its table and the columns renamed.
ROLE_VIEWS = {
    "full_time_result": ("result_dimension", {
        "result_id": "ft_result_id", "result_code": "ft_result_code", "result": "ft_result"}),
    "half_time_result": ("result_dimension", {
        "result_id": "ht_result_id", "result_code": "ht_result_code", "result": "ht_result"}),
    "opposition_team": ("team_dimension", {
        "team_id": "opposition_team_id", "team": "opposition_team",
        "origin_location": "opposition_team_origin_location"}),
}

# How often each pairing went from one half-time result to one full-time result.
PAIRING_RESULTS = """
SELECT t.team, o.opposition_team, h.ht_result, r.ft_result, count(*) AS matches,
       sum(coalesce(f.half_time_points, 0)) AS ht_points, sum(coalesce(f.full_time_points, 0)) AS ft_points
FROM team_match_fact f
JOIN team_dimension t ON f.team_id = t.team_id
JOIN opposition_team o ON f.opposition_team_id = o.opposition_team_id
JOIN half_time_result h ON f.half_time_result_id = h.ht_result_id
JOIN full_time_result r ON f.full_time_result_id = r.ft_result_id
GROUP BY ALL
"""

# Reporting view: the fact joined to its dimensions with readable names.
TEAM_MATCH_REPORT_VIEW = """
SELECT m.match_date, m.season, m.division, t.team, o.team AS opposition, v.venue,
       CASE WHEN r.referee_id = 1 THEN 'Unknown'
            ELSE concat(r.referee_name, ' ', r.referee_surname) END AS referee,
       ft.result_code AS full_time_result, ht.result_code AS half_time_result,
       f.full_time_points, f.half_time_points, f.full_time_goals, f.half_time_goals, f.corners,
       f.fouls_committed, f.shots, f.shots_on_target, f.yellow_cards, f.red_cards
FROM team_match_fact f
JOIN match_dimension m ON f.match_id = m.match_id
JOIN team_dimension t ON f.team_id = t.team_id
JOIN team_dimension o ON f.opposition_team_id = o.team_id
JOIN venue_dimension v ON f.venue_id = v.venue_id
JOIN referee_dimension r ON f.referee_id = r.referee_id
JOIN result_dimension ft ON f.full_time_result_id = ft.result_id
JOIN result_dimension ht ON f.half_time_result_id = ht.result_id
"""


def match_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the staged tables under ``root`` into a fresh warehouse store."""
    return load_match_warehouse(_model(spark, root), _new_store(spark))


def match_reporting_views(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse, publish its views and count results per pairing through them."""
    match_warehouse_load(spark, root)
    return spark.sql(PAIRING_RESULTS)
