"""Column functions against hand-derived cases and brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starforge.functions.dates import parse_day_first_date
from starforge.functions.dicts import dict_entries
from starforge.functions.fuzzy import fuzzy_score, register_fuzzy_functions
from starforge.functions.text import (
    clean_repr, last_token, split_person_name, strip_last_token, strip_punctuation,
)
from starforge.plans.crime import split_csv_line


def brute_score(a, b):
    """The positional similarity written as plainly as possible."""
    if a is None or b is None:
        return 0.0
    if a.rstrip(" ").lower() == b.rstrip(" ").lower():
        return 100.0
    a, b = a[:200].lower(), b[:200].lower()
    n = max(len(a), len(b))
    a, b = a.ljust(n, "_"), b.ljust(n, " ")
    total = 0
    for i, ch in enumerate(a):
        d = [abs(i - j) for j, c in enumerate(b) if c == ch]
        total += n - min(d) if d else 0
    if total == 0:
        return None
    return ((20000 * total + n * n) // (2 * n * n)) / 100


HAND_CASES = [
    ("Dean", "Dean", 100.0), ("Stoke", "stoke ", 100.0), ("Dean", "Dena", 87.5),
    ("Dean", "Deane", 80.0), ("Deane", "Dean", 88.0), ("abc", "cba", 55.56),
    ("aab", "abb", 88.89), ("a b", "a", 66.67), ("West ", "West Ham ", 55.56),
    ("abc", "xyz", None), (None, "x", 0.0), ("aaaa", "a", 62.5),
]


def test_fuzzy_score_hand_cases(spark):
    df = spark.createDataFrame(HAND_CASES, "a string, b string, want double")
    got = [(r.a, r.b, r.s) for r in df.select("a", "b", fuzzy_score("a", "b").alias("s")).collect()]
    assert got == [(a, b, w) for a, b, w in HAND_CASES]


def test_fuzzy_score_matches_brute_force(spark):
    rng = random.Random(7)
    alphabet = "abcAB _é"
    pairs = [("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))),
              "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9)))) for _ in range(400)]
    pairs += [("x" * 210, "x" * 205 + "y"), ("", "a"), ("", "")]
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select("a", "b", fuzzy_score("a", "b").alias("s")).collect()
    for r in rows:
        assert r.s == brute_score(r.a, r.b), (r.a, r.b)


def test_fuzzy_sql_functions(spark):
    register_fuzzy_functions(spark)
    assert spark.sql("SELECT fuzzy_score('Dean', 'Dena') AS s").first().s == 87.5
    rows = spark.sql(
        "SELECT t.a, m.score FROM VALUES ('Dean', 'Dena'), ('abc', 'xyz') AS t(a, b), "
        "LATERAL fuzzy_match(t.a, t.b) m"
    ).collect()
    assert [(r.a, r.score) for r in rows] == [("Dean", 87.5)]


def test_name_tokens(spark):
    df = spark.createDataFrame(
        [("Stoke City",), ("Arsenal",), ("Ann Mae Lee",), ("Solo",), ("Park Park Rangers",)], "s string"
    )
    rows = df.select(
        last_token("s").alias("t"), strip_last_token("s").alias("x"), split_person_name("s").alias("p")
    ).collect()
    assert [(r.t, r.x) for r in rows] == [
        ("City", "Stoke "), ("", "Arsenal"), ("Lee", "Ann Mae "), ("", "Solo"),
        ("Rangers", "Park Park "),
    ]
    assert [(r.p.name, r.p.surname) for r in rows][2:4] == [("Ann Mae", "Lee"), ("Solo", "")]


def test_attribute_cleaning(spark):
    df = spark.createDataFrame([("u'full_bar'",), ("'menu'",), ("None",), ("{a: b!}",)], "s string")
    rows = df.select(clean_repr("s").alias("c"), strip_punctuation("s").alias("p")).collect()
    assert [r.c for r in rows][:3] == ["Full_bar", "Menu", "None"]
    assert rows[3].p == "a b"


def test_day_first_dates(spark):
    df = spark.createDataFrame(
        [("14/08/1993",), ("14/08/93",), ("31/02/05",), ("1/8/05",), (None,), ("junk",)], "s string"
    )
    got = [r.d for r in df.select(parse_day_first_date("s").alias("d")).collect()]
    assert got == [dt.date(1993, 8, 14), dt.date(2093, 8, 14), None, None, None, None]
    lit = [r.d for r in df.select(parse_day_first_date("s", literal=True).alias("d")).collect()]
    assert lit[0] == dt.date(2093, 8, 14)


def test_dict_entries(spark):
    df = spark.createDataFrame(
        [("{'lot': True, u'street': None, 'lot': False}",), ("None",), ("",), (None,), ("{}",)],
        "s string",
    )
    rows = df.select(dict_entries("s").alias("e")).collect()
    assert [(e.key, e.value) for e in rows[0].e] == [("street", "None"), ("lot", "False")]
    assert all(r.e == [] for r in rows[1:])


@pytest.mark.parametrize(
    "line,fields",
    [
        ('a,"b, c",d', ["a", "b, c", "d"]),
        (",x,,", ["", "x", "", ""]),
        ("", [""]),
        ('a,"unterminated', None),
        ('a,b"c"d,e', None),
    ],
)
def test_csv_split(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_csv_line("line").alias("f")).first().f == fields
