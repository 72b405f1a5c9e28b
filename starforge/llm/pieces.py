"""SentencePiece ids of whole texts, with the place in the source that each id stands for.

Texts are normalised here, as the model says: at each place the longest entry of its compiled
character map is replaced, else one character is kept; then white space is squeezed and marked.
Every normalised byte remembers where in the source its characters began.  The normalised text
is cut into pieces by the ``sentencepiece`` library itself, from a copy of the model that changes no
text, so ids equal those of the library.  A piece's span in the source (UTF-8 bytes, end exclusive)
is then read off its first byte and the byte after it.  Of a character spelt as several byte pieces, the
last one holds the span and the others are empty; so is the mark that begins every text.

Null and empty texts have no pieces.  Repeated keys are separate texts; only the named columns
are read, so others may have any name.  A text of any length is encoded whole: where no piece of
the vocabulary crosses the beginning of a word, long texts are encoded in parts, with the same ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.words import text_slices
from starforge.session import read_table

SPACE = "▁"  # stands for a space in normalised text
PART = 1 << 20  # characters encoded at once where a text can be cut
USER_DEFINED, BYTE = 4, 6  # types of vocabulary entries


def read_character_map(blob: bytes) -> dict[str, str]:
    """What each string of a compiled character map becomes.

    The map is a double-array trie of 32-bit units behind its size in bytes, then the results,
    each ended by a zero byte.  All its paths are followed at once, one byte further per pass.
    """
    if not blob:
        return {}
    size = int.from_bytes(blob[:4], "little")
    units, results = np.frombuffer(blob, "<u4", size // 4, 4), blob[4 + size :]
    below = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
    byte = np.arange(1, 256, dtype=np.uint32)
    nodes, paths, found = below(units[:1]), [b""], {}
    while len(nodes):
        children = nodes[:, None] ^ byte
        labels = np.where(children < len(units), units[np.minimum(children, len(units) - 1)], 0) & 0x800000FF
        parent, label = np.nonzero(labels == byte)
        at = children[parent, label]
        paths = [paths[p] + bytes([b + 1]) for p, b in zip(parent.tolist(), label.tolist())]
        nodes = at ^ below(units[at])
        for i in np.flatnonzero(units[at] >> 8 & 1).tolist():
            start = int(units[nodes[i]] & 0x7FFFFFFF)
            found[paths[i].decode()] = results[start : results.index(b"\0", start)].decode()
    return found


class PieceEncoder:
    """Encodes and decodes with one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto.FromString(model)
        rules = proto.normalizer_spec
        self._prefix, self._squeeze, self._mark = rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces
        self._suffix = proto.trainer_spec.treat_whitespace_as_suffix
        self._map = read_character_map(rules.precompiled_charsmap)
        self._longest = max(map(len, self._map), default=0)
        own = sorted((p.piece for p in proto.pieces if p.type == USER_DEFINED), key=len, reverse=True)
        self._own = set(own)
        self._mapped = self._candidates(own)
        self._decoder = SentencePieceProcessor(model_proto=model)
        rules.Clear()
        rules.name = "identity"
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self._encoder = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self._sizes = np.array([1 if p.type == BYTE else len(p.piece.encode()) for p in proto.pieces], np.int64)
        self._unknown = self._encoder.unk_id()
        crossing = re.compile("[^{0}]{0}".format(SPACE))
        self._border = None if self._suffix or any(crossing.search(p.piece) for p in proto.pieces) else crossing

    def _candidates(self, own: list[str]) -> re.Pattern | None:
        """Matches the vocabulary's own strings and the characters that are first alone, or second, in an entry of the map."""
        marked = {s[0] if len(s) == 1 else s[1] for s in self._map}
        # Single sets are slow to search beyond U+FFFF; there, any character may be one.
        inner = "".join(re.escape(c) for c in sorted(marked) if c <= "\uffff") + "\U00010000-\U0010ffff"
        choices = [re.escape(s) for s in own] + ["[{}]".format(inner)] * bool(marked)
        return re.compile("|".join(choices)) if choices else None

    def _replaced(self, text: str) -> Iterator[tuple[int, int, str]]:
        """(start, end, result) of each replaced string, in characters."""
        done = at = 0
        while self._mapped and (match := self._mapped.search(text, at)):
            start, at = match.span()
            if match[0] in self._own:
                done = at
                yield start, at, match[0]
                continue
            places = [(first, first + size) for first in (start - 1, start) if first >= done for size in range(self._longest, 0, -1)]
            for first, end in places:
                if end <= len(text) and (result := self._map.get(text[first:end])) is not None:
                    done = at = end
                    yield first, end, result
                    break

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the source byte where it begins."""
        kept, places, at, size = [], [], 0, 0
        for start, end, result in self._replaced(text):
            before, made = text[at:start].encode(), result.encode()
            kept += [before, made]
            places += [_characters(before) + size, np.full(len(made), size + len(before))]
            at, size = end, size + len(before) + len(text[start:end].encode())
        rest = text[at:].encode()
        data = np.frombuffer(b"".join([*kept, rest]), np.uint8)
        source = np.concatenate([*places, _characters(rest) + size, [size + len(rest)]])
        if self._squeeze:
            space = data == 0x20
            keep = ~space | np.append(False, ~space[:-1])
            ends = " " + SPACE if self._mark else " "  # a mark that the text itself holds ends it too
            stop = len(data.tobytes().decode().rstrip(ends).encode())
            keep[stop:] = False
            data, source = data[keep], np.append(source[:-1][keep], source[stop])
        if not len(data):
            return "", source[-1:]
        if self._prefix:
            data = np.append(data, 0x20) if self._suffix else np.append(0x20, data)
            source = np.append(source, source[-1]) if self._suffix else np.append(source[0], source)
        normal = data.astype(np.uint8).tobytes().decode()
        if self._mark:
            source = np.repeat(source, np.append(np.where(data == 0x20, len(SPACE.encode()), 1), 1))
            normal = normal.replace(" ", SPACE)
        return normal, source

    def _parts(self, text: str) -> Iterator[str]:
        at = 0
        while self._border and len(text) - at > PART and (border := self._border.search(text, at + PART)):
            yield text[at : border.start() + 1]
            at = border.start() + 1
        yield text[at:]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(ids, starts, ends) of each text."""
        normal = [self.normalise(text) for text in texts]
        parts = [list(self._parts(text)) for text, _ in normal]
        made = iter(self._encoder.encode_as_numpy([p for own in parts for p in own], num_threads=1))
        out = []
        for own, (_, source) in zip(parts, normal):
            flat = np.concatenate([next(made) for _ in own])
            sizes = self._sizes[flat]
            if self._unknown in flat:  # an unknown piece is as long as what it stands for
                pieces = [p for part in own for p in self._encoder.encode(part, out_type=str)]
                sizes = np.where(flat == self._unknown, [len(p.encode()) for p in pieces], sizes)
            ends = np.cumsum(sizes)
            out.append((flat, source[ends - sizes].astype(np.int32), source[ends].astype(np.int32)))
        return out

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The library's text for each text's ids."""
        return self._decoder.decode(ids, num_threads=1) if ids else []


def _characters(raw: bytes) -> np.ndarray:
    """For each byte, where its character begins."""
    data = np.frombuffer(raw, np.uint8)
    return np.maximum.accumulate(np.where(data & 0xC0 == 0x80, 0, np.arange(len(data))))


_encoders: dict[bytes, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """The task process's encoder, kept for the tasks that follow."""
    if model not in _encoders:
        _encoders.clear()
        _encoders[model] = PieceEncoder(model)
    return _encoders[model]


def _model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids, starts, ends)``: each text's piece ids and their spans in its UTF-8 bytes.

    ``model`` is the path of a model file, by default ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_model(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text")):
                raw = data.tobytes()
                found = encoder.encode([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])])
                edges = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in found)]), pa.int32())
                lists = [pa.ListArray.from_arrays(edges, pa.array(np.concatenate(x), pa.int32())) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(row, end - row), *lists], ["key", "ids", "starts", "ends"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, "key {}, ids array<int>, starts array<int>, ends array<int>".format(kind)).withColumnRenamed("key", key)


def decode_pieces(encoded: DataFrame, model: str | None = None, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``(key, ids, text)``: the text that the library gives for each row's ids; none for null ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(_model(model))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                ids, sizes = part.column("ids"), pc.list_value_length(part.column("ids")).fill_null(0)
                texts = encoder.decode(np.split(ids.flatten().to_numpy(), np.cumsum(sizes)[:-1]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["key", "ids", "text"])

    kind = encoded.schema[key].dataType.simpleString()
    rows = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    return rows.mapInArrow(decode, "key {}, ids array<int>, text string".format(kind)).withColumnRenamed("key", key)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """How the default model encodes every document of ``documents``, and what it decodes to."""
    ids = encode_pieces(read_table(spark, folder, "documents"))
    return decode_pieces(ids).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
