"""Token files: documents as compressed token ids with access to single documents.

A token folder holds two Parquet tables that any Hadoop file system can keep:

* ``dictionary``: one row, the zstandard dictionary trained on serialised id arrays,
  the 64-bit hash that names it, and the bytes per id;
* ``blocks``: rows of about ``BLOCK_BYTES`` in key order.  ``frames`` holds the
  documents' zstandard frames one after another, ``offsets`` where each begins, so one
  short document is read without decompressing its neighbours.

Documents are range-partitioned by key, so that files, blocks and documents all follow
key order, and each is encoded once.  Every document ends with ``end_id``.  A null text
is an empty one.  Rows that share a key are kept, in the order of their texts.

The dictionary is trained on at most about ``SAMPLE_DOCS`` documents of up to
``SAMPLE_BYTES`` bytes each; it changes the size of the files, never what they hold.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.words import range_hashes, text_slices
from starforge.session import read_table, run_dir

BLOCK_BYTES = 1 << 20
SAMPLE_DOCS = 1000
SAMPLE_BYTES = 16 << 10
DICTIONARY_BYTES = 64 << 10


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text and at each space surely between two visible characters.

    Before the space stands visible ASCII or the end of a two- or three-byte character, after it
    any visible byte; leading bytes that may begin a white space character (C2, E1, E2, E3) don't count.
    """
    byte = np.arange(256)
    lead2, lead3 = (byte >= 0xC3) & (byte <= 0xDF), (byte == 0xE0) | ((byte >= 0xE4) & (byte <= 0xEF))
    ascii_, follows = (byte > 0x20) & (byte < 0x7F), byte >= 0x80
    opens = ascii_ | lead2 | lead3 | (byte >= 0xF0)
    at = np.flatnonzero(data == 0x20)
    at = at[(at > 2) & (at < len(data) - 1)]
    one, two, three = data[at - 1], data[at - 2], data[at - 3]
    at = at[(ascii_[one] | (follows[one] & (lead2[two] | (follows[two] & lead3[three])))) & opens[data[at + 1]]]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins = np.zeros(len(data), bool)
    begins[at] = True
    begins[filled - 1] = False  # a space that ends a text
    begins[filled] = True
    return np.flatnonzero(begins)


class PieceEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer, most pieces from memory.

    Such a tokenizer never merges across a single space between two visible characters, so a
    text's ids are those of its pieces from space to space.  Pieces are looked up by two 64-bit
    hashes; the tokenizer encodes those not held yet, once for each slice of text.  Texts that
    hold the string of an added token, such as an end mark, go through the tokenizer whole.
    """

    SLOTS = 1 << 21
    POOL = 1 << 24  # ids held for known pieces before memory is cleared

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(definition)
        self._added = [x.content.encode() for x in self._tokenizer.get_added_tokens_decoder().values() if x.content]
        self._cut = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._tokenize = self._tokenizer.model.tokenize
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        # How the model writes the bytes of characters below U+0800.
        self._spelling = {b: spell(chr(b))[0][0] for b in range(0x80)}
        for code in range(0x80, 0x800, 0x40):
            self._spelling[chr(code).encode()[0]] = spell(chr(code))[0][0][0]
        for b in range(0x80, 0xC0):
            self._spelling[b] = spell(chr(b))[0][0][1]
        self.kind = np.uint16 if self._tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros((self.SLOTS, 2), np.uint64)
        self._spans = np.zeros((self.SLOTS, 2), np.uint32)
        self._pool = np.zeros(1 << 16, self.kind)
        self._used = 0

    def _ids(self, piece: str) -> list[int]:
        # One word as the tokenizer cuts them; another first character can begin a piece of its own, as in 'see.
        if (piece[0] == " " or piece[0].isalpha()) and piece[1:].isalpha() and max(piece) < "\u0800":
            spelt = [piece.encode().decode("latin-1").translate(self._spelling)]
        else:
            spelt = [x for x, _ in self._cut(piece)]
        return [token.id for x in spelt for token in self._tokenize(x)]

    def _learn(self, raw: bytes, starts: list[int], ends: list[int]) -> np.ndarray:
        """Append the pieces' ids to the pool; their spans there."""
        made = [self._ids(raw[s:e].decode()) for s, e in zip(starts, ends)]
        sizes = np.fromiter(map(len, made), np.int64, len(made))
        total = int(sizes.sum())
        while self._used + total > len(self._pool):
            self._pool = np.concatenate([self._pool, np.zeros_like(self._pool)])
        self._pool[self._used : self._used + total] = np.fromiter(chain.from_iterable(made), self.kind, total)
        ends_ = np.cumsum(sizes) + self._used
        self._used += total
        return np.stack([ends_ - sizes, sizes], axis=1).astype(np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts data[offsets[i]:offsets[i + 1]] in a row, and where each text's begin."""
        ids, edges = self._encode_pieces(data, offsets)
        marked = self._with_added(data.tobytes(), offsets)
        if not marked:
            return ids, edges
        parts = np.split(ids, edges[1:-1])
        for i in marked:
            text = data[offsets[i] : offsets[i + 1]].tobytes().decode()
            parts[i] = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.kind)
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])

    def _with_added(self, raw: bytes, offsets: np.ndarray) -> list[int]:
        """The texts that hold an added token's string."""
        found = set()
        for token in self._added:
            at = raw.find(token)
            while at >= 0:
                i = int(np.searchsorted(offsets, at, side="right")) - 1
                if at + len(token) <= offsets[i + 1]:
                    found.add(i)
                    at = raw.find(token, int(offsets[i + 1]))
                else:  # the end of one text and the beginning of the next
                    at = raw.find(token, at + 1)
        return sorted(found)

    def _encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self._used > self.POOL:
            self._clear()
        starts = _piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys = range_hashes(data, starts, ends)
        slots = (keys[:, 0] & np.uint64(self.SLOTS - 1)).astype(np.int64)
        spans = self._spans[slots]
        new = np.flatnonzero((self._keys[slots] != keys).any(axis=1))
        if len(new):
            _, first, back = np.unique(keys[new, 0], return_index=True, return_inverse=True)
            one = new[first]
            made = self._learn(data.tobytes(), starts[one].tolist(), ends[one].tolist())
            spans[new] = made[back]
            free = (self._keys[slots[one]] == 0).all(axis=1)  # who came first stays: mostly frequent pieces
            self._keys[slots[one[free]]] = keys[one[free]]
            self._spans[slots[one[free]]] = made[free]
            clash = free & (self._keys[slots[one]] != keys[one]).any(axis=1)
            self._keys[slots[one[clash]]] = 0
        sizes = spans[:, 1].astype(np.int64)
        edges = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._pool[np.arange(edges[-1]) + np.repeat(spans[:, 0] - edges[:-1], sizes)]
        return ids, edges[np.searchsorted(starts, offsets)]


_encoders: dict[str, PieceEncoder] = {}


def _encoder(definition: str) -> PieceEncoder:
    """The task process's encoder; processes serve many tasks, so known pieces last."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = PieceEncoder(definition)
    return _encoders[definition]


def train_dictionary(docs: DataFrame, key: str, text: str, encoder: PieceEncoder, end_id: int) -> bytes:
    """A zstandard dictionary from the ids of a bounded sample of documents."""
    count = docs.count()
    picked = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).filter(
        (F.pmod(F.xxhash64("key", F.lit("dictionary")), F.lit(count // SAMPLE_DOCS + 1)) == 0)
        & (F.octet_length("text") <= SAMPLE_BYTES)
    )
    texts = [r.text for r in picked.orderBy("key", "text").limit(2 * SAMPLE_DOCS).collect()]
    samples: list[bytes] = []
    for _, _, data, offsets in text_slices(pa.array(texts, pa.string())):
        ids, edges = encoder.encode(data, offsets)
        samples += [np.append(ids[a:b], encoder.kind(end_id)).tobytes() for a, b in zip(edges[:-1], edges[1:])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few documents to train on: they are the dictionary
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 0
) -> None:
    """Write the documents' ids below ``folder``; ``tokenizer`` is the path of a tokenizer's JSON file."""
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    encoder = PieceEncoder(definition)
    dictionary, width = train_dictionary(docs, key, text, encoder, end_id), np.dtype(encoder.kind).itemsize
    del encoder
    name = xxhash.xxh64(dictionary).intdigest() >> 1
    spark.createDataFrame([(name, bytearray(dictionary), width)], "dictionary long, content binary, id_bytes int").coalesce(
        1
    ).write.parquet(folder + "/dictionary")
    shared = spark.sparkContext.broadcast((definition, dictionary))
    kind = docs.schema[key].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(parts, "key").sortWithinPartitions("key", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value[0])
        packer = _compressor(shared.value[1])
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text"), BLOCK_BYTES):
                ids, edges = encoder.encode(data, offsets)
                ids, edges = np.insert(ids, edges[1:], end_id), edges + np.arange(len(edges))
                frames = [packer.compress(ids[a:b].tobytes()) for a, b in zip(edges[:-1], edges[1:])]
                keys = batch.column("key").slice(row, end - row)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()),
                    pa.array([before], pa.int64()),
                    pa.array([name], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                    pa.array([np.diff(edges)], pa.list_(pa.int64())),
                    pa.array([np.cumsum([0, *map(len, frames)])], pa.list_(pa.int64())),
                    pa.array([b"".join(frames)], pa.binary()),
                ], ["part", "before", "dictionary", "keys", "lengths", "offsets", "frames"])
                before += len(ids)

    ordered.mapInArrow(
        encode,
        "part int, before long, dictionary long, keys array<{}>, lengths array<long>, "
        "offsets array<long>, frames binary".format(kind),
    ).write.option("compression", "none").parquet(folder + "/blocks")


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdCompressor()


def _dictionary(spark: SparkSession, folder: str) -> tuple[int, bytes, type]:
    row = spark.read.parquet(folder + "/dictionary").first()
    return row.dictionary, bytes(row.content), np.uint16 if row.id_bytes == 2 else np.uint32


def _ids(row: dict, i: int, name: int, reader: zstandard.ZstdDecompressor, kind: type) -> np.ndarray:
    """The ids of document ``i`` of a block."""
    if row["dictionary"] != name:
        raise ValueError("block was written with dictionary {}, not {}".format(row["dictionary"], name))
    frame = row["frames"][row["offsets"][i] : row["offsets"][i + 1]]
    return np.frombuffer(reader.decompress(frame), kind)


def _decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()


def read_tokens(spark: SparkSession, folder: str, keys: list | None = None) -> DataFrame:
    """``(key, ids)`` of all documents, or of those with one of ``keys``, decompressing no others."""
    name, dictionary, kind = _dictionary(spark, folder)
    blocks = spark.read.parquet(folder + "/blocks")
    if keys is not None:
        blocks = blocks.filter(F.arrays_overlap("keys", F.lit(keys).cast(blocks.schema["keys"].dataType)))
    wanted = None if keys is None else set(keys)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _decompressor(dictionary)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                own = [j for j, key in enumerate(row["keys"]) if wanted is None or key in wanted]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["keys"][j] for j in own], batch.schema.field("keys").type.value_type),
                    pa.array([_ids(row, j, name, reader, kind).astype(np.int32) for j in own], pa.list_(pa.int32())),
                ], ["key", "ids"])

    return blocks.mapInArrow(read, "key {}, ids array<int>".format(blocks.schema["keys"].dataType.elementType.simpleString()))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a token folder: ``key``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``.

    The checksum is that of the stored ids as little-endian unsigned 32-bit integers.
    """
    name, dictionary, kind = _dictionary(spark, folder)
    blocks = spark.read.parquet(folder + "/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")).alias("size"))
    # One row per written file, so that one task can add them up and all can hold them.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    key_type = blocks.schema["keys"].dataType.elementType.simpleString()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _decompressor(dictionary)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                n = len(row["keys"])
                lengths = np.array(row["lengths"], np.int64)
                crcs = [zlib.crc32(_ids(row, j, name, reader, kind).astype("<u4").tobytes()) for j in range(n)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * n, pa.int32()),
                    pa.array(row["keys"], batch.schema.field("keys").type.value_type),
                    pa.array(row["before"] + np.cumsum(lengths) - lengths),
                    pa.array(lengths),
                    pa.array(crcs, pa.int64()),
                ], ["part", "key", "start", "n_tokens", "ids_crc32"])

    found = blocks.mapInArrow(check, "part int, key {}, start long, n_tokens long, ids_crc32 long".format(key_type))
    return found.join(F.broadcast(offsets), "part").select(
        "key", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` and report each document as the files hold it.

    ``tokenizer`` is by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    return _written(read_table(spark, folder, "documents"), tokenizer)


def _written(docs: DataFrame, tokenizer: str | None) -> DataFrame:
    spark = docs.sparkSession
    target = run_dir(spark, "tokens")
    write_tokens(docs, target, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_index(spark, target).withColumnRenamed("key", "doc_id")
