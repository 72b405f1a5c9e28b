"""Exact removal of repeated passages of ``window`` words or more across documents.

The corpus is indexed by fixed blocks: every document is cut into non-overlapping
blocks of ``window // 2`` words.  A passage of ``window`` words always holds one whole
block of each place it occurs at, so probing the blocks with every rolling block-sized
word window of every document hits all repeats.  Hits are extended to every full
window around them; those windows are compared by content, and all but the earliest
place of each content is removed.  Their union is the set of maximal repeats.

Work moves as sorted arrays of hashes, never as one row per word:

1. documents are dealt once into homes by key;
2. a home sends its distinct rolling hashes to the hash's bucket, which answers with
   those that hit a block (32 bits of hash per bucket: a hit only selects candidates);
3. a home sends each distinct candidate window once, with its first place; the bucket
   keeps the earliest place of each window and answers with all others;
4. the home removes the words.

However often a passage repeats, it costs one entry per home.  Windows are compared by
a 64-bit hash beside an independent hash that picks the bucket, not by their bytes.

Null and empty texts have no words.  Rows that share a key count as separate documents
in the order of their texts; a null key sorts first.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.words import NOT_SPACE, Words, find_words, text_slices
from starforge.session import read_table

WINDOW = 20


def _pack(values: np.ndarray) -> bytes:
    """The values' bytes, all first bytes first: the equal high bytes then compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpack(raw: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _steps(values: np.ndarray) -> bytes:
    """Sorted values as packed differences."""
    return _pack(np.diff(values, prepend=values.dtype.type(0)))


def _from_steps(raw: bytes, kind: type) -> np.ndarray:
    return np.cumsum(_unpack(raw, kind), dtype=kind)


class _Home:
    """The documents of one home in key order, a slice of text at a time."""

    def __init__(self, table: pa.Table):
        order = pc.sort_indices(table, sort_keys=[("key", "ascending"), ("text", "ascending")], null_placement="at_start")
        self.table = table.take(order)
        self.keys = self.table.column("key").cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()

    def slices(self):
        """(first row, end row, words, hashes, words before this slice)."""
        before = 0
        for row, end, data, offsets in text_slices(self.table.column("text")):
            words = find_words(data, offsets, NOT_SPACE)
            yield row, end, words, words.hashes(), before
            before += len(words.starts)


def _buckets(hashes: np.ndarray, n: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(n)).astype(np.int64)


def _positions(words: Words) -> np.ndarray:
    return np.arange(len(words.starts)) - np.repeat(words.first[:-1], words.counts)


def _anchors(words: Words, hashes: np.ndarray, block: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling block hashes and which may matter: whole, and in a text that holds a window."""
    grams = words.grams(hashes, block)
    long_enough = np.repeat(words.counts >= window, words.counts)[: len(grams)]
    return grams, words.whole(block) & long_enough


def _cut(buckets: np.ndarray, n: int) -> np.ndarray:
    """Where each bucket's run begins and ends in sorted bucket numbers."""
    return np.searchsorted(buckets, np.arange(n + 1))


def repeated_words(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, homes: int | None = None
) -> DataFrame:
    """Per document: ``key``, ``n_words``, ``n_removed``, ``kept`` (its remaining words, one space between).

    ``homes`` is the number of parts that the documents and the hashes are dealt into; one part has
    to fit in a task's memory.  It is the number of shuffle partitions unless given.
    """
    n = homes or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = window // 2
    home = F.pmod(F.xxhash64(F.col(key), F.lit(1)), F.lit(n)).cast("int")
    dealt = docs.select(
        home.alias("home"), F.col(key).cast("long").alias("key"), F.col(text).alias("text")
    ).repartition(n, "home")

    def probe(table: pa.Table) -> pa.Table:
        """Each bucket's distinct rolling hashes: bit 33 marks a repeat, bit 32 a block."""
        held = []
        for _, _, words, hashes, _ in _Home(table).slices():
            grams, whole = _anchors(words, hashes, block, window)
            aligned = (_positions(words)[: len(grams)] % block == 0)[whole]
            grams = grams[whole]
            held.append((_buckets(grams, n).astype(np.uint64) << np.uint64(33)) | (grams & np.uint64(0xFFFFFFFF)) << np.uint64(1) | aligned)
        codes = np.sort(np.concatenate(held)) if held else np.zeros(0, np.uint64)
        values, first, counts = np.unique(codes >> np.uint64(1), return_index=True, return_counts=True)
        marks = (codes[first + counts - 1] & np.uint64(1)).astype(np.uint8) | ((counts > 1).astype(np.uint8) << 1)
        edges = _cut((values >> np.uint64(32)).astype(np.int64), n)
        low = (values & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        runs = [(b, edges[b], edges[b + 1]) for b in range(n) if edges[b] < edges[b + 1]]
        return pa.table({
            "bucket": pa.array([b for b, _, _ in runs], pa.int32()),
            "home": pa.array([table.column("home")[0].as_py()] * len(runs), pa.int32()),
            "hashes": pa.array([_steps(low[s:e]) for _, s, e in runs], pa.binary()),
            "marks": pa.array([np.packbits(np.unpackbits(marks[s:e, None], axis=1)[:, 6:]).tobytes() for _, s, e in runs], pa.binary()),
        })

    def match(table: pa.Table) -> pa.Table:
        """For each home, those of its hashes that occur again and are a block somewhere."""
        sent = [_from_steps(x, np.uint32) for x in table.column("hashes").to_pylist()]
        marks = [
            np.unpackbits(np.frombuffer(m, np.uint8), count=2 * len(s)).reshape(-1, 2)
            for m, s in zip(table.column("marks").to_pylist(), sent)
        ]
        every = np.concatenate(sent)
        flags = np.concatenate(marks)
        blocks = np.unique(every[flags[:, 1] > 0])
        ordered = np.sort(every)
        again = np.union1d(ordered[1:][ordered[1:] == ordered[:-1]], every[flags[:, 0] > 0])
        hits = np.intersect1d(again, blocks)
        return pa.table({
            "home": table.column("home"),
            "bucket": table.column("bucket"),
            "hits": pa.array([_steps(np.intersect1d(s, hits, assume_unique=True)) for s in sent], pa.binary()),
        })

    def extend(table: pa.Table, found: pa.Table) -> pa.Table:
        """Each distinct window around a hit with its first place; later places here are repeats."""
        if not table.num_rows:
            return pa.Table.from_pylist([], _WINDOWS)
        docs_here = _Home(table)
        known = np.sort(np.concatenate([np.zeros(0, np.uint64)] + [
            _from_steps(x, np.uint32).astype(np.uint64) | np.uint64(b << 32)
            for b, x in zip(found.column("bucket").to_pylist(), found.column("hits").to_pylist())
        ]))
        seen = np.zeros(1 << 22, bool)
        seen[(known & np.uint64((1 << 22) - 1)).astype(np.int64)] = True
        hashes_, buckets_, places_, rows_ = [], [], [], []
        for row, _, words, hashes, before in docs_here.slices():
            grams, whole = _anchors(words, hashes, block, window)
            maybe = np.flatnonzero(whole & seen[(grams & np.uint64((1 << 22) - 1)).astype(np.int64)])
            codes = _buckets(grams[maybe], n).astype(np.uint64) << np.uint64(32) | grams[maybe] & np.uint64(0xFFFFFFFF)
            hit = maybe[known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes] if len(known) else maybe[:0]
            near = np.zeros(len(hashes) + 1, np.int32)
            np.add.at(near, np.maximum(hit - (window - block), 0), 1)
            np.add.at(near, hit + 1, -1)
            full = words.whole(window)
            at = np.flatnonzero((np.cumsum(near)[: len(full)] > 0) & full)
            hashes_.append(words.grams(hashes, window)[at])
            buckets_.append(_buckets(words.grams(hashes, window, family=2)[at], n))
            places_.append((at + before).astype(np.uint32))
            rows_.append(row + np.searchsorted(words.first, at, side="right") - 1)
        hashes, buckets = np.concatenate(hashes_), np.concatenate(buckets_)
        places, keys = np.concatenate(places_), docs_here.keys[np.concatenate(rows_)]
        order = np.lexsort((hashes, buckets))  # stable: the first of equal windows is the earliest
        hashes, buckets, places, keys = hashes[order], buckets[order], places[order], keys[order]
        first = np.ones(len(order), bool)
        first[1:] = (hashes[1:] != hashes[:-1]) | (buckets[1:] != buckets[:-1])
        repeats = places[~first]
        hashes, buckets, places, keys = hashes[first], buckets[first], places[first], keys[first]
        edges = _cut(buckets, n)
        runs = [(b, edges[b], edges[b + 1]) for b in range(n) if edges[b] < edges[b + 1]]
        own = table.column("home")[0].as_py()
        return pa.Table.from_pydict({
            "bucket": [b for b, _, _ in runs] + [own],
            "home": [own] * (len(runs) + 1),
            "hashes": [_steps(hashes[s:e]) for _, s, e in runs] + [None],
            "keys": [_pack(keys[s:e]) for _, s, e in runs] + [None],
            "places": [_pack(places[s:e]) for _, s, e in runs] + [_steps(np.sort(repeats))],
        }, _WINDOWS)

    def settle(table: pa.Table) -> pa.Table:
        """For each home, the places whose window has an earlier place elsewhere."""
        rows = table.to_pylist()
        passed = [(r["home"], r["places"]) for r in rows if r["hashes"] is None]
        sent = [r for r in rows if r["hashes"] is not None]
        if sent:
            hashes = [_from_steps(r["hashes"], np.uint64) for r in sent]
            keys = np.concatenate([_unpack(r["keys"], np.int64) for r in sent])
            places = np.concatenate([_unpack(r["places"], np.uint32) for r in sent])
            every = np.concatenate(hashes)
            order = np.lexsort((keys, every))
            later = np.zeros(len(every), bool)
            later[order[1:]] = every[order[1:]] == every[order[:-1]]
            ends = np.cumsum([len(h) for h in hashes])
            for r, end, size in zip(sent, ends, map(len, hashes)):
                own = slice(end - size, end)
                passed.append((r["home"], _steps(np.sort(places[own][later[own]]))))
        return pa.Table.from_pydict({"home": [h for h, _ in passed], "places": [p for _, p in passed]}, _REPEATS)

    def remove(table: pa.Table, repeats: pa.Table) -> pa.Table:
        docs_here = _Home(table) if table.num_rows else None
        gone = [_from_steps(x, np.uint32) for x in repeats.column("places").to_pylist()]
        gone = np.sort(np.concatenate([np.zeros(0, np.uint32), *gone])).astype(np.int64)
        counts, removed, kept = [], [], []
        for _, _, words, _, before in docs_here.slices() if docs_here else ():
            total = len(words.starts)
            own = gone[np.searchsorted(gone, before) : np.searchsorted(gone, before + total)] - before
            cover = np.zeros(total + window + 1, np.int32)
            np.add.at(cover, own, 1)
            np.add.at(cover, own + window, -1)
            keep = np.cumsum(cover)[:total] == 0
            raw = words.data.tobytes()
            left = np.flatnonzero(keep)
            edges = np.searchsorted(left, words.first)
            spans = list(zip(words.starts[left].tolist(), words.ends[left].tolist()))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                kept.append(b" ".join([raw[s:e] for s, e in spans[a:b]]))
            counts.append(words.counts)
            removed.append(words.counts - np.diff(edges))
        return pa.table({
            "key": docs_here.table.column("key") if docs_here else pa.array([], pa.int64()),
            "n_words": pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64()),
            "n_removed": pa.array(np.concatenate([np.zeros(0, np.int64), *removed]), pa.int64()),
            "kept": pa.array([x.decode() for x in kept], pa.string()),
        })

    probes = dealt.groupBy("home").applyInArrow(probe, "bucket int, home int, hashes binary, marks binary")
    hits = probes.groupBy("bucket").applyInArrow(match, "home int, bucket int, hits binary")
    windows = dealt.groupBy("home").cogroup(hits.groupBy("home")).applyInArrow(
        extend, "bucket int, home int, hashes binary, keys binary, places binary"
    )
    repeats = windows.groupBy("bucket").applyInArrow(settle, "home int, places binary")
    out = dealt.groupBy("home").cogroup(repeats.groupBy("home")).applyInArrow(
        remove, "key long, n_words long, n_removed long, kept string"
    )
    return out.withColumnRenamed("key", key)


_WINDOWS = pa.schema([
    ("bucket", pa.int32()), ("home", pa.int32()), ("hashes", pa.binary()), ("keys", pa.binary()), ("places", pa.binary())
])
_REPEATS = pa.schema([("home", pa.int32()), ("places", pa.binary())])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document of ``documents`` once repeated passages are gone."""
    found = repeated_words(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
