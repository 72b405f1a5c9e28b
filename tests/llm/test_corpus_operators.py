"""The corpus operators against plain Python versions on small made-up documents.

All texts here, personal data and insults included, are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from corpus_pipeline import drop_near_duplicates
from starforge.llm.decontaminate import decontaminate, find_contamination
from starforge.llm.licenses import scan_licenses
from starforge.llm import lines as line_groups
from starforge.llm.lines import cut_lines, drop_repeated_lines
from starforge.llm.mixing import mix_sources, pareto_mix, share_targets
from starforge.llm.private import find_private
from starforge.llm.simhash import allocate_thresholds, near_duplicates
from starforge.llm.substrings import repeated_words
from starforge.llm.tokens import PieceEncoder, read_tokens, token_index, write_tokens
from starforge.llm.toxicity import fit_network, score_texts
from starforge.llm.vectors import nearest
from starforge.llm.words import text_slices
from starforge.session import run_dir

SCHEMA = "doc_id long, text string, source string, `key` string, `items` int, `size` int, `hash` string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["w{}".format(i) for i in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = prose(45)
    made = [prose(rng.randint(1, 120)) for _ in range(40)]
    made += [prose(30) + " " + shared + "\n" + prose(20) for _ in range(6)]
    copied = prose(90)
    made += [copied, copied, copied + " end", None, "", " \t\n ", "é ñ x 日本 " * 30, "long " * 30_000]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "s{}".format(i % 3) if i % 7 else None, "k", 1, 2, "h") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_go_but_their_first_place_stays(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = split(text)
        keep = [True] * len(words)
        for s in range(len(words) - 19):
            gram = tuple(words[s : s + 20])
            if gram in seen:
                keep[s : s + 20] = [False] * 20
            seen.add(gram)
        expected[i] = (len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_words(docs).collect()}
    assert got == expected
    assert repeated_words(docs.limit(0)).count() == 0


def test_rows_that_share_a_key_are_separate_documents(spark):
    text = " ".join("v{}".format(i) for i in range(25))
    rows = repeated_words(spark.createDataFrame([(1, text), (1, text), (None, None)], "doc_id long, text string")).collect()
    assert sorted(r.n_removed for r in rows) == [0, 0, 25]


def test_contamination_is_found_and_removed(spark, docs, texts):
    item = " ".join(split(texts[3] * 3)[:14]).upper()
    bench = spark.createDataFrame([(7, item), (8, item), (9, None), (10, ""), (11, "nowhere found")], "item_id long, text string")
    rows = {r.doc_id: r for r in find_contamination(docs, bench).collect()}
    assert len(rows) == len(texts)
    cleaned = {r.doc_id for r in decontaminate(docs, bench).collect()}
    assert cleaned == {i for i, r in rows.items() if not r.n_hit}
    words = split(texts[45])
    passage = spark.createDataFrame([(1, " ".join(words[40:60]))], "item_id long, text string")
    hit = {r.doc_id: (r.n_hit, r["items"]) for r in find_contamination(docs, passage).collect() if r.n_hit}
    assert set(hit) == set(range(40, 46)) and all(v == (20, ["1"]) for v in hit.values())
    left = {r.doc_id: r.text for r in decontaminate(docs, passage, remove="spans").collect()}
    assert len(split(left[45])) == len(words) - 20 and left[0] == texts[0]


def test_token_files_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = run_dir(spark, "test-tokens")
    write_tokens(docs, folder, path)
    plain = Tokenizer.from_file(path)
    expected = [plain.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    assert {r.key: r["ids"] for r in read_tokens(spark, folder).collect()} == dict(enumerate(expected))
    assert [r["ids"] for r in read_tokens(spark, folder, [5]).collect()] == [expected[5]]
    starts = {r.key: r.start for r in token_index(spark, folder).collect()}
    assert starts == {i: sum(map(len, expected[:i])) for i in range(len(texts))}


def test_ids_are_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    made = ["one two", "a <|endoftext|> b", "", "'see", "'very good", "'state", "x<|endoftext|><|endoftext|>", "half <|endof", "text|> rest", "(word 'see \"say", None]
    with open(path, encoding="utf-8") as file:
        encoder = PieceEncoder(file.read())
    [(_, _, data, offsets)] = text_slices(pa.array(made, pa.string()))
    ids, edges = encoder.encode(data, offsets)
    got = [ids[a:b].tolist() for a, b in zip(edges[:-1], edges[1:])]
    assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in made]


def test_mix_meets_targets_and_repeats(docs):
    assert share_targets([("a", 10), ("b", 100), (None, 10)], (1.0, 2.0, 3.0), 3) == {None: 30.0, "a": 30.0, "b": 60.0}
    rows = pareto_mix(docs.filter("doc_id < 53")).collect()
    taken = {}
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
    for r in rows:
        assert abs(taken[r.source] - r.target) <= 60
    assert sorted(rows) == sorted(pareto_mix(docs.filter("doc_id < 53").repartition(5)).collect())
    mixed = mix_sources(docs.filter("doc_id < 53"))
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_near_duplicates_match_brute_force(docs, texts):
    prints = []
    for text in texts:
        words = split((text or "").translate({c: c + 32 for c in range(65, 91)}))
        grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            label[i] = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (prints[i], label[i]) for i in range(len(texts))}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    one, other = (" ".join("{}{}".format(c, i) for i in range(60)) for c in "ab")
    rows = [(1, one), (1, one), (1, other), (2, one), (2, other), (None, "c d e f g h"), (None, "c d e f g h")]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, one), (1, other), (None, "c d e f g h")]


def test_thresholds_share_out_the_distance():
    cost, chosen = allocate_thresholds([[0, 1, 9], [0, 5, 6], [0, 2, 3]], 2)
    assert sum(t + 1 for t in chosen) == 3 and cost == 4 and chosen == [0, -1, 1]


def line_documents():
    rng = random.Random(11)
    line = lambda: "line {}".format(rng.randint(0, 100_000))
    passages = [[line() for _ in range(rng.randint(3, 30))] for _ in range(5)]
    made = [[x for _ in range(4) for x in (*rng.choice(passages), *(line() for _ in range(rng.randint(0, 9))))] for _ in range(30)]
    return ["\n".join(x) for x in made] + [None, "", "\n\n\n", "one", "a\r\nb\r\n"]


def test_repeated_lines_match_a_plain_version(spark):
    texts, seen, expected = line_documents(), set(), {}
    for i, text in enumerate(texts):
        lines, kept = text.split("\n") if text else [], []
        for start, stop in cut_lines([x.encode() for x in lines]):
            chunk = tuple(lines[start:stop])
            if stop - start == 1 or chunk not in seen:
                kept += chunk
            seen.add(chunk)
        expected[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_lines, r.n_removed, r.kept) for r in drop_repeated_lines(docs).collect()}
    assert got == expected and any(n for _, n, _ in got.values())
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_lines_with_equal_hashes_but_other_bytes_stay(spark, monkeypatch):
    monkeypatch.setattr(line_groups, "chunk_hash", lambda content: b"one for all")
    docs = spark.createDataFrame([(i, "\n".join("{} {}".format(i, n) for n in range(50))) for i in range(4)], "doc_id long, text string")
    assert {r.n_removed for r in drop_repeated_lines(docs).collect()} == {0}


def test_repeated_lines_go_once_a_first_copy_is_kept(spark):
    block = "\n".join("shared line {}".format(i) for i in range(40))
    rows = [(1, "a\nb\n" + block), (2, "other\n" + block + "\nend"), (3, "single"), (4, None), (5, "")]
    got = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].n_removed == 0 and got[1].kept == rows[0][1]
    assert got[2].n_removed >= 20 and got[2].kept.startswith("other")
    assert (got[3].kept, got[4].kept, got[5].n_lines) == ("single", "", 0)


def test_whole_copies_of_short_texts_go(spark):
    made = ["\n".join("text {} line {}".format(i, n) for n in range(2 + i % 6)) for i in range(60)]
    rows = [(i, made[i % 60]) for i in range(120)]
    got = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].kept == made[i] and got[i + 60].kept == "" for i in range(60))


def test_plain_private_data(spark):
    text = "a.b@c.example.org. and x@y.example 10.0.0.300, 10.0.0.3, 4111 1111-1111 1111, é +1 (202) 555-0100"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "@ + ." * 9)], "doc_id long, text string")
    got = {r.doc_id: r for r in find_private(rows).collect()}
    found = [(s.kind, text[s.start : s.end]) for s in got[1].plain]
    assert found == [
        ("email", "a.b@c.example.org"), ("email", "x@y.example"), ("ip", "10.0.0.3"),
        ("card", "4111 1111-1111 1111"), ("phone", "+1 (202) 555-0100"),
    ]
    assert not got[2].plain and not got[3].plain and not got[4].plain


def test_a_single_secret_among_many_documents_is_found(spark):
    # The secret is made up for the test.
    text = lambda i: "token = 'q7Rt2LmX9vKd4WzP'" if i == 5003 else "built release2024candidate{} in 1200300{}".format(i, i)
    docs = spark.createDataFrame([(i, text(i)) for i in range(12_000)], "doc_id long, text string")
    more = {r.doc_id: [s.value for s in r.more] for r in find_private(docs).collect() if r.more}
    assert more == {5003: ["q7Rt2LmX9vKd4WzP"]}


def test_numbers_outside_the_fixed_formats_are_found(spark):
    # The numbers are made up for the test.
    made = ["phone (202) 555-0100", "ssn 123-45-6789", "call 303-555-0{} now", "account no. 55{}0071", "built in 1200300{}", "on 2024-01-15 at 10:{}"]
    docs = spark.createDataFrame([(i, made[i % 6].format(100 + i % 800)) for i in range(600)], "doc_id long, text string")
    more = {r.doc_id: [s.value for s in r.more] for r in find_private(docs).collect()}
    assert [more[i] for i in range(6)] == [["202) 555-0100"], ["123-45-6789"], ["303-555-0102"], ["551030071"], [], []]


def test_license_notices_and_phrases(spark):
    rows = spark.createDataFrame([
        (1, "x. Licensed under CC BY-NC 4.0. ALL rights reserved"), (2, "Released under the MIT License."),
        (3, None), (4, "the license of a bird"),
    ], "doc_id long, text string")
    got = {r.doc_id: r for r in scan_licenses(rows).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 3, 8, "cc-by,reserved")
    assert got[2].labels == "mit" and got[2].n_base == 0 and got[2].score > 0.5
    assert (got[3].n_words, got[3].first_word, got[4].labels, got[4].score) == (0, None, "", 0.0)


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(1)
    clean = ["w{}".format(i) for i in range(200)]
    text = lambda bad: " ".join(rng.choice(clean) for _ in range(60)) + (" blargo{} ".format(rng.randint(0, 99)) if bad else " ") + " ".join(rng.choice(clean) for _ in range(20))
    rows = [(i, text(i % 2), i % 2) for i in range(400)] + [(400, None, 0), (401, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    net = fit_network(docs.select("doc_id", "text"), docs.filter("doc_id < 300").select("doc_id", "toxic"))
    held = score_texts(docs.filter("doc_id >= 300"), "text", net).collect()
    right = [(r.score >= 0.5) == bool(r.toxic) for r in held if r.text]
    assert np.mean(right) > 0.9 and all(r.score == 0 for r in held if not r.text)
    with pytest.raises(ValueError):
        fit_network(docs.select("doc_id", "text"), docs.filter("toxic = 0").select("doc_id", "toxic"))


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.3, (120, 5)).round(1)
    vectors[40:60] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, [1.0, None, 1.0, 1.0, 1.0]), (502, [float("nan")] * 5), (503, [float("inf")] * 5), (504, []), (550, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in nearest(frame, frame["vec_id"] % 50 == 0).collect())
    whole, expected = np.floor(256 * vectors).astype(int), []
    for q in (0, 50, 100):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == expected
