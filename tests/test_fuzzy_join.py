"""The indexed similarity join against the score of every pair, on made-up names."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from starforge.functions.fuzzy import fuzzy_match_lateral, fuzzy_score
from starforge.operators.fuzzy_join import candidate_pairs, fuzzy_pairs
from starforge.plans import matches

LETTERS = "aaeiounrstlmkzé  _.İ"


@pytest.fixture(scope="module")
def sides(spark):
    rng = random.Random(3)
    name = lambda: "".join(rng.choice(LETTERS) for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 6, 7, 9, 12])))
    left = [name() for _ in range(150)] + ["", "   ", "A ", "Smith", "SMITH  ", "x" * 210, "q", None]
    right = [t[:-1] + rng.choice(LETTERS) if t and rng.random() < 0.6 else name() for t in left for _ in (0, 1)]
    right += ["", "_", "a_b", "smith", "smyth", "x" * 205, "smith", None]
    frame = lambda texts, t, n: spark.createDataFrame([(x, i) for i, x in enumerate(texts)], "{} string, {} int".format(t, n)).cache()
    yield frame(left, "a", "i"), frame(right, "b", "j")
    spark.catalog.clearCache()


@pytest.mark.parametrize("threshold, inclusive", [(80.0, False), (80.0, True), (50.0, False), (95.0, False)])
def test_no_pair_is_lost_and_none_is_added(sides, threshold, inclusive):
    left, right = sides
    every = left.crossJoin(right).withColumn("score", fuzzy_score("a", "b"))
    wanted = every.filter(F.col("score") >= threshold if inclusive else F.col("score") > threshold)
    rows = lambda df: sorted(map(tuple, df.select("i", "j", "score").collect()))
    assert rows(fuzzy_pairs(left, right, "a", "b", threshold, inclusive)) == rows(wanted)


def test_the_index_leaves_most_pairs_out_without_a_nested_loop(sides):
    left, right = sides
    pairs = candidate_pairs(left, right, "a", "b", 80.0)
    assert pairs.count() < left.count() * right.count() / 3
    assert "NestedLoop" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_the_sql_table_function_equals_the_expression(spark, sides):
    pairs = sides[0].crossJoin(sides[1]).select("a", "b").distinct().filter("a IS NOT NULL AND b IS NOT NULL")
    scored = pairs.withColumn("score", fuzzy_score("a", "b")).filter("score IS NOT NULL")
    assert sorted(map(tuple, fuzzy_match_lateral(pairs, "a", "b").collect())) == sorted(map(tuple, scored.collect()))


def test_best_candidates_are_the_best_of_all_fuzzy_pairs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    best = {}
    for r in matches.team_fuzzy_pairs(spark, folder).collect():
        best.setdefault(r.raw_name, []).append((r.score, r.team))
    wanted = {(name, team, score, sum(s == max(found)[0] for s, _ in found))
              for name, found in best.items() for score, team in found if score == max(found)[0]}
    assert {tuple(r) for r in matches.best_team_candidates(spark, folder).collect()} == wanted and wanted
