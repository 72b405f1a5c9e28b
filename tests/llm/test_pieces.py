"""Piece ids and their places against the sentencepiece library, on made-up texts."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from starforge.llm import pieces
from starforge.llm.pieces import PieceEncoder, decode_pieces, encode_pieces

SIGNS = [" ", "  ", "a", "e", "the", "̊", "́", "ﬁ", "①", "ｶ", "ﾞ", "日", "🎉", "\n", "　", "ﷺ", "▁", "ᄀ", "ᅡ"]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(5)
    return ["", " ", " two  spaces ", "x" * 200] + ["".join(rng.choices(SIGNS, k=rng.randint(1, 30))) for _ in range(400)]


def spans(processor: sentencepiece.SentencePieceProcessor, text: str) -> list[tuple[int, int]]:
    """The library's spans, which count characters, in bytes."""
    places = [0]
    for sign in text:
        places.append(places[-1] + len(sign.encode()))
    return [(places[a], places[b]) for a, b in processor.encode_as_offset_mapping(text)["offsets"]]


@pytest.mark.parametrize("squeeze", [False, True])
@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
def test_ids_and_places_equal_the_librarys(model, texts, rule, squeeze):
    proto = ModelProto.FromString(model)
    if rule:
        known = ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        proto.normalizer_spec.precompiled_charsmap = known.normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = squeeze
    own, library = PieceEncoder(proto.SerializeToString()), sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    for text, (ids, starts, ends) in zip(texts, own.encode(texts)):
        assert ids.tolist() == library.encode(text), text
        assert list(zip(starts.tolist(), ends.tolist())) == spans(library, text), text


def test_long_texts_are_cut_without_a_trace(model, monkeypatch):
    text = "some  words\n and 日本語 then " * 300
    whole = PieceEncoder(model).encode([text])[0]
    monkeypatch.setattr(pieces, "PART", 50)
    assert all((a == b).all() for a, b in zip(whole, PieceEncoder(model).encode([text])[0]))


def test_texts_of_a_table_go_there_and_back(spark, model, texts):
    rows = [(i, t, "k", "i") for i, t in enumerate([*texts, None, texts[9], "long " * 50_000])]
    docs = spark.createDataFrame([*rows, rows[9], (None, "no id", "k", "i")], "doc_id long, text string, `key` string, `ids` string")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = decode_pieces(encode_pieces(docs.repartition(3))).collect()
    wanted = [(r.doc_id, library.encode(r.text or "")) for r in docs.collect()]
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    assert order((r.doc_id, r.ids, r.text) for r in got) == order((i, ids, library.decode(ids)) for i, ids in wanted)
    assert decode_pieces(encode_pieces(docs.limit(0))).count() == 0
