"""License notices: versions and near misses, and phrase places against a plain search; texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from starforge.llm.licenses import PHRASES, TEMPLATES, find_notices, scan_licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

LABELLED = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Licensed under the Apache License, Version 1.1": "",
    "This work is licensed under the GNU General Public License, version 2": "gpl,gpl-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "This work is licensed under the GNU General Public License, version 1": "gpl",
    "Licensed under CC BY-NC 3.0": "cc-by",
    "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
    "a report released under the MIT umbrella": "",
    "Released under the MIT License.": "mit",
    "the license of a bird": "",
}


def labels(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.labels for r in scan_licenses(rows).orderBy("doc_id").collect()]


def test_only_the_right_version_is_named(spark):
    around = "Some words before. {} And a few more words behind it."
    texts = [*LABELLED, *map(around.format, LABELLED)]
    assert labels(spark, texts) == [*LABELLED.values()] * 2


def test_full_notices_are_found_with_a_word_added_or_left_out(spark):
    notices = [(label, text.replace("*", "")) for label, text in TEMPLATES if len(text) > 150]
    changed = [" ".join(w for i, w in enumerate(t.split()) if i != 40).replace("\n", "\n # ") for _, t in notices]
    added = [" ".join([*t.split()[:45], "really", *t.split()[45:]]) for _, t in notices]
    for texts in ([t for _, t in notices], changed[:-1], added[:-1]):
        assert all(label in found.split(",") for (label, _), found in zip(notices, labels(spark, texts)))
    halves = [" ".join(t.split()[: len(t.split()) // 3]) for _, t in notices if len(t) > 500]
    assert not {"mit", "bsd", "gpl-2.0"} & set(",".join(labels(spark, halves)).split(","))


def test_phrase_places_equal_a_plain_search(spark):
    rng = random.Random(9)
    parts = ["cc", "CC-BY", "by", "general", "Public", "license", "all", "RIGHTS", "reserved", "é", "x", "ALL rights reserved", "cc by cc by"]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(parts, k=rng.randrange(40))) for _ in range(150)] + [None, "", "by " * 60_000 + "cc by"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    for r in scan_licenses(rows).collect():
        own = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or ""))
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(own), len(found), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
    assert scan_licenses(rows.limit(0)).count() == 0


def test_rows_of_one_id_share_their_votes(spark):
    halves = ["Licensed under the Apache License", "a b c d License, Version 2.0"]
    rows = [(i, t) for i in (1, None) for t in halves] + [(2, halves[0]), (3, halves[1]), (4, None), (5, ""), (None, None)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert all(r.labels == ("apache-2.0" if r.doc_id in (1, None) else "") for r in found)
    assert sorted(r.n_words for r in found) == [0, 0, 0, 5, 5, 5, 8, 8, 8]


def test_texts_are_split_once_and_between_words(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    plan = find_notices(docs, TEMPLATES)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(translate(text") == 1
    assert "regexp_extract_all" not in plan
