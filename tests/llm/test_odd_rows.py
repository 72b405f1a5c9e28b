"""Empty tables, texts without words, missing keys and large numbers; all rows are made up."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from starforge.llm.mixing import mix_sources, pareto_mix
from starforge.llm.substrings import repeated_words
from starforge.llm.toxicity import fit_network, score_texts
from starforge.llm.vectors import nearest


def test_texts_without_words_score_the_share_of_their_like(spark):
    rng = random.Random(3)
    prose = lambda bad: " ".join(rng.choice("abcdefgh") for _ in range(20)) + (" blargo" if bad else "")
    rows = [(i, prose(i % 2), i % 2) for i in range(60)] + [(100 + i, text, int(i == 0)) for i, text in enumerate(["", None, " ?! ", "--"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    net = fit_network(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in score_texts(docs, "text", net).collect()}
    assert {scores[i] for i in range(100, 104)} == {0.25}


def test_no_documents_have_no_scores(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for labels in ([], [(1, 0), (2, 1)]):
        net = fit_network(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert score_texts(docs, "text", net).count() == 0


def test_a_missing_key_comes_first(spark):
    text = " ".join("v{}".format(i) for i in range(30))
    rows = repeated_words(spark.createDataFrame([(3, text), (None, text), (-5, text)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in rows} == {None: 0, -5: 30, 3: 30}


def test_large_components_are_compared_exactly(spark):
    rows = [(i, [x, 1.0, -x / 3]) for i, x in enumerate([1e5, -2e5, 1.5, 3e5, 0.25, 1e5])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 3, k=2).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    for query in range(3):
        best = sorted((-sum(a * b for a, b in zip(whole[query], whole[i])), i) for i in whole if i != query)[:2]
        assert sorted((-r.score, r.vec_id) for r in found if r.query_id == query) == best


def test_rows_that_share_an_id_search_for_themselves(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (0, [0.0, 1.0]), (1, [2.0, 0.0]), (2, [0.0, 3.0]), (2, [1.0, 1.0]), (3, [1.0, 2.0])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=2).collect()
    assert sorted((r["rank"], r.vec_id, r.score >> 16) for r in found) == [(1, 1, 2), (1, 2, 3), (2, 2, 1), (2, 3, 2)]


def test_a_mix_with_repeated_keys_stays_on_target(spark):
    rng = random.Random(6)
    rows = [(i % 7 if i % 9 else None, "w{} ".format(i) * rng.randint(1, 40), "abc"[i % 3], i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, `size` int")
    found = pareto_mix(docs).collect()
    assert len(found) == len(rows)
    for source in "abc":
        of = [r for r in found if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in of) - of[0].target) <= 1
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in found)


def test_no_documents_make_no_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert pareto_mix(docs).count() == 0 and mix_sources(docs).count() == 0
