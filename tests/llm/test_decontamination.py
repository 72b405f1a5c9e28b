"""Benchmark passages against a plain search, in one block of test items and in many; texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from starforge.llm import decontaminate as module
from starforge.llm.decontaminate import decontaminate, find_contamination

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return [(m[0], m.start(), m.end()) for m in re.finditer(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]


def plain(text, items):
    """Which words are hit, and by which items."""
    own = [w for w, _, _ in words(text)]
    hit, found = [False] * len(own), set()
    for name, item in items:
        test = [w for w, _, _ in words(item)]
        n = min(10, len(test))
        windows = {tuple(test[i : i + n]) for i in range(len(test) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit[i : i + n] = [True] * n
                found.add(name)
    return hit, sorted(found - {None})


def cut(text, hit):
    kept, at = [], 0
    for i, (_, start, end) in enumerate(words(text)):
        if hit[i]:
            if not i or not hit[i - 1]:
                kept.append(text[at:start])
            at = end
    return text if text is None else "".join(kept) + text[at:]


@pytest.mark.parametrize("block", [None, 60])
def test_the_size_of_the_benchmark_changes_nothing(spark, monkeypatch, block):
    rng = random.Random(2)
    prose = ["W{}".format(rng.randrange(60)) for _ in range(3000)]
    some = lambda n: (lambda a: rng.choice([" ", ", ", " É "]).join(prose[a : a + n]))(rng.randrange(2900))
    items = [("i{}".format(i), some(rng.choice([1, 3, 9, 10, 11, 25]))) for i in range(12)]
    items += [("i1", items[5][1]), (None, some(12)), ("i99", None), ("i98", ""), ("i97", "?! -")]
    texts = [some(rng.randrange(1, 60)) for _ in range(60)] + [t for _, t in items] + [some(5) + ".\n" + items[3][1] + items[4][1]]
    # Two items that overlap within one document.
    long = " ".join("v{}".format(i) for i in range(31))
    items += [("a", " ".join(long.split()[4:18])), ("b", " ".join(long.split()[9:27]))]
    texts += [long, long, "v1 " * 30_000]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, items string, n_hit int").repartition(3)
    tests = spark.createDataFrame(items, "item_id string, text string")
    if block:
        monkeypatch.setattr(module, "BLOCK_BYTES", sum(len(t or "") for _, t in items) // 4)
    wanted = {i: plain(t, items) for i, t in enumerate(texts)}
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(docs, tests).collect()}
    assert found == {i: (len(hit), sum(hit), names) for i, (hit, names) in wanted.items()}
    left = {r.doc_id: r.text for r in decontaminate(docs, tests, remove="spans").collect()}
    assert left == {i: cut(t, wanted[i][0]) for i, t in enumerate(texts)}
    kept = decontaminate(docs, tests)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, (hit, _) in wanted.items() if not any(hit)}
    assert find_contamination(docs.limit(0), tests).count() == 0 and decontaminate(docs, tests.limit(0)).count() == len(texts)
