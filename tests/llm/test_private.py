"""Personal data: formats against plain Python, and what the trees add; all personal data and secrets are made up."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from starforge.llm.private import candidates, find_private, set_threshold

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        doubled = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(x - 9 * (x > 9) for x in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_formats_match_a_plain_version(spark):
    rng = random.Random(8)
    parts = ["a.b@c.org", "x@y", "@", "10.0.0.1", "300.1.1.1", ".7", "4111 1111-1111 1111", "+1 (202) 555-0100", "+", " ", "é", "12-", "日本", "--"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(300)] + [" 10.0.0.1 é" * 700, "", None]
    rows = find_private(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = [(m.start(), i, k, m.end()) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, texts[r.doc_id] or "") if valid(k, m.group())]
        assert [tuple(s)[:4] for s in r.plain] == sorted(found)


def test_private_values_without_any_sign_are_found(spark):
    rng = random.Random(5)
    letters = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"
    secret = lambda: "".join(rng.choice(letters) for _ in range(31)) + "7x"
    phone = lambda: "{}-{}-{:04d}".format(rng.randint(30, 99), rng.randint(200, 999), rng.randint(0, 9999))
    kinds = [
        lambda: ("token: " + secret(), None), lambda: ("we saw it, " + (v := secret()) + " was there", v),
        lambda: ("phone " + phone(), None), lambda: ("ask at " + (v := phone()) + " or so", v),
        lambda: ("see chapter-{}-introduction".format(rng.randint(1, 99)), ""), lambda: ("on 2024-01-{} at 10:30".format(rng.randint(10, 28)), ""),
    ]
    made = [kinds[i % 6]() for i in range(1800)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(made)], "doc_id long, text string")
    more = {r.doc_id: [s.value for s in r.more] for r in find_private(docs).collect()}
    hidden = [i for i, (_, value) in enumerate(made) if value]
    assert sum(made[i][1] in more[i] for i in hidden) >= 0.9 * len(hidden)
    assert not any(more[i] for i, (_, value) in enumerate(made) if value == "")


def test_thresholds_follow_the_share_marked():
    assert set_threshold([(0.9, 50, 100), (0.5, 1, 1000)]) == 0.9
    assert set_threshold([(0.9, 0, 100)]) is None
    assert set_threshold([(0.5, 10, 1000)]) is None  # trees that tell nothing apart add nothing


def test_a_key_is_kept_whole_and_reported_once(spark):
    # A run of digits inside the key passes as a card number.
    key = "Zk4111111111111111qLmPwXyRt"
    rows = [(i, "secret = '{}'".format(key)) for i in range(40)] + [(i, "word-number-{} here".format(i)) for i in range(40, 99)]
    more = {r.doc_id: [s.value for s in r.more] for r in find_private(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(more[i] == ([key] if i < 40 else []) for i in range(99))


def test_very_many_numbers_in_one_text(spark):
    text = " and ".join("10.{}.{}.7".format(i % 250, i % 199) for i in range(100_000))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "token: a1b2c3d4e5f6g7")], "doc_id long, text string")
    start = time.monotonic()
    rows = find_private(docs).selectExpr("doc_id", "size(plain) n", "get(plain, 99999).end last").collect()
    assert sorted((r.n, r.last) for r in rows if r.doc_id) == [(100_000, len(text))] * 2 and len(rows) == 3
    assert time.monotonic() - start < 120


def test_no_documents_hold_nothing(spark):
    assert find_private(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_number_of_any_length_is_read(spark):
    texts = ["7" * 20_000, "7 " * 20_000]  # made up for the test
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(candidates(F.col("text")).alias("found")).collect()
    assert sorted((c.start, c.end, c.marked) for r in found for c in r.found) == [(0, 20_000, False), (0, 39_999, False)]
