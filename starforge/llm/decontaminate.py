"""Benchmark decontamination: find and remove test passages in training documents.

Every test item is cut into windows of ``window`` consecutive normalised words
(ASCII case folded, punctuation dropped); an item with fewer words is one window.
The windows' hashes are a small set that is broadcast and probed with every
rolling window of every document.  A hash hit counts only after its words have
been compared.  Documents never move: the scan is one map pass.  A test set above ``BLOCK_BYTES`` is
scanned in several blocks, one held at a time; every block marks words of the whole original text,
and only when all are through are documents or spans removed, so that the result is the same.

Null and empty texts have no words and are clean.  Repeated items or documents
are each reported.  The words of an item without an id count as hit, but it can't be named.
Only the named columns are read, so others may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.words import ALPHANUMERIC, Words, find_words, text_slices
from starforge.session import read_table, run_dir

WINDOW = 10
BLOCK_BYTES = 16 << 20  # text of test items that is broadcast at once


class _Windows:
    """The items' windows as sorted hashes, with the word and the item behind each."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.names = [item for item, _ in items]
        texts = pa.array([text for _, text in items], pa.string())
        (_, _, data, offsets), = text_slices(texts, 1 << 40) if items else [(0, 0, np.zeros(0, np.uint8), np.zeros(1, np.int64))]
        self.words = find_words(data, offsets, ALPHANUMERIC, lower=True)
        hashes, owner = self.words.hashes(), np.repeat(np.arange(len(items)), self.words.counts)
        sizes = np.minimum(self.words.counts, window)
        self.by_length = {}
        for n in np.unique(sizes[sizes > 0]).tolist():
            at = np.flatnonzero(self.words.whole(n))
            at = at[sizes[owner[at]] == n]
            grams = self.words.grams(hashes, n)[at]
            order = np.lexsort((owner[at], grams))
            grams, at = grams[order], at[order]
            # An item that repeats a window is kept once for it.
            new = np.ones(len(at), bool)
            new[1:] = (grams[1:] != grams[:-1]) | (owner[at[1:]] != owner[at[:-1]])
            seen = np.zeros(1 << 20, bool)
            seen[(grams & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
            self.by_length[n] = (grams[new], seen, at[new].astype(np.int32), owner[at[new]].astype(np.int32))

    def hits(self, words: Words) -> Iterator[tuple[int, int, list[str | None]]]:
        """(first word, words, items) of each verified window."""
        hashes = words.hashes()
        for n, (known, seen, places, owners) in self.by_length.items():
            grams = words.grams(hashes, n)
            likely = np.flatnonzero(seen[(grams & np.uint64((1 << 20) - 1)).astype(np.int64)] & words.whole(n))
            first, end = (np.searchsorted(known, grams[likely], side=side) for side in ("left", "right"))
            for at, a, b in zip(likely[end > first].tolist(), first[end > first].tolist(), end[end > first].tolist()):
                phrase = _phrase(words, at, n)
                same = [self.names[owners[k]] for k in range(a, b) if _phrase(self.words, places[k], n) == phrase]
                if same:
                    yield at, n, same


def _phrase(words: Words, at: int, n: int) -> bytes:
    spans = zip(words.starts[at : at + n].tolist(), words.ends[at : at + n].tolist())
    return b" ".join(words.data[s:e].tobytes() for s, e in spans)


def _marked(docs: DataFrame, place: int, keep: bool, benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``marks`` (a bit per word) and ``items``; column ``place`` holds the texts.

    The texts themselves are left out of the result unless ``keep``.
    """
    spark = docs.sparkSession
    tests = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).filter("text is not null")
    blocks = (tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    out = docs.select(
        "*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.lit(None).cast("binary").alias("marks"), F.array().cast("array<string>").alias("items"),
    )
    for k in range(blocks):
        part = tests.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        shared, last = spark.sparkContext.broadcast(_Windows([tuple(r) for r in part], window)), k + 1 == blocks

        def scan(batches: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, end, data, offsets in text_slices(batch.column(place)):
                    columns = batch.slice(row, end - row).columns
                    words = find_words(data, offsets, ALPHANUMERIC, lower=True)
                    hit, found = _mark(words, shared.value)
                    marks, counts = [], []
                    for i, old in enumerate(columns[-2].to_pylist()):
                        own = hit[words.first[i] : words.first[i + 1]]
                        if old:
                            own = own | np.unpackbits(np.frombuffer(old, np.uint8), count=len(own)).astype(bool)
                        counts.append(int(own.sum()))
                        marks.append(np.packbits(own).tobytes() if counts[-1] else None)
                    items = [sorted({*old, *found.get(i, set())} - {None}) for i, old in enumerate(columns[-1].to_pylist())]
                    if last and not keep:
                        columns[place] = pa.nulls(end - row, columns[place].type)
                    made = [pa.array(words.counts, pa.int64()), pa.array(counts, pa.int64()), pa.array(marks, pa.binary()), pa.array(items, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays([*columns[:-4], *made], batch.schema.names)

        out = out.mapInArrow(scan, out.schema)
        if not last:  # stored, so that no task holds two blocks
            path = run_dir(spark, "contamination")
            out.write.parquet(path)
            shared.destroy()
            out = spark.read.parquet(path)
    return out


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_hit`` (words inside test windows), ``items``."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return _marked(rows, 1, False, benchmark, item, item_text, window).select(F.col("key").alias(key), "n_words", "n_hit", "items")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    remove: str = "documents",
) -> DataFrame:
    """``docs`` with all their columns, less the documents or only the spans that test windows cover.

    ``remove="spans"`` cuts each run of covered words, with what lies between them, out of the text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    place = docs.columns.index(text)
    numbered = docs.toDF(*["c{}".format(i) for i in range(len(docs.columns))])  # names that can't clash
    marked = _marked(numbered, place, True, benchmark, item, item_text, window)
    if remove == "documents":
        return marked.filter("n_hit = 0").select(*numbered.columns).toDF(*docs.columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for i, marks in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if marks:
                    raw = np.frombuffer(texts[i].encode(), np.uint8)
                    words = find_words(raw, np.array([0, len(raw)]), ALPHANUMERIC)
                    texts[i] = _without(raw, words, np.unpackbits(np.frombuffer(marks, np.uint8), count=len(words.starts)))
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return marked.select(*numbered.columns, "marks").mapInArrow(cut, numbered.schema).toDF(*docs.columns)


def _mark(words: Words, windows: _Windows) -> tuple[np.ndarray, dict[int, set[str | None]]]:
    """Which words lie inside test windows, and the items found in each text that has any."""
    hit, items = np.zeros(len(words.starts), bool), {}
    for at, n, owners in windows.hits(words):
        hit[at : at + n] = True
        items.setdefault(int(np.searchsorted(words.first, at, side="right")) - 1, set()).update(owners)
    return hit, items


def _without(raw: np.ndarray, words: Words, hit: np.ndarray) -> str:
    """The text less its runs of hit words."""
    runs = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    kept, at = [], 0
    for a, b in runs.reshape(-1, 2):
        kept.append(raw[at : words.starts[a]].tobytes())
        at = words.ends[b - 1]
    kept.append(raw[at:].tobytes())
    return b"".join(kept).decode()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of ``documents`` repeats passages of ``benchmark``."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
