"""Removal of line groups that repeat across documents.

A document's lines are cut into chunks where a hash rolling over ``SPAN`` line hashes says so,
about every ``SPACING`` lines, but never after fewer than ``SHORTEST`` lines: single lines are too
common to be removed, so each belongs to a chunk with its neighbours.  Boundaries depend on nearby
lines alone: text put in front of a passage shifts it without changing its chunks, apart from those
at its ends, which take in lines beside it.  A chunk that occurs again anywhere stays at its first
place, by key and line, and goes everywhere else.  Texts of one line stay.

Chunks are counted by hash.  Then the bytes behind each repeated hash are compared: each task
reduces them to its distinct contents before they move, so a common chunk costs one copy per
task.  Should one hash ever stand for different contents, its chunks all stay.

Null and empty texts have no lines.  Rows that share a key are told apart by their texts, and
rows alike in both are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.skew import join_facts
from starforge.llm.words import text_slices
from starforge.session import read_table, run_dir

SPAN = 2
SPACING = 4
SHORTEST = 2  # lines of a chunk
LONGEST = 64  # likewise; a last line left over comes on top


def chunk_hash(content: bytes) -> bytes:
    return xxhash.xxh3_128_digest(content)


def cut_lines(lines: list[bytes]) -> list[tuple[int, int]]:
    """(first line, end line) of each content-defined chunk; only a text of one line has a chunk of one."""
    hashes = [xxhash.xxh64_intdigest(x) for x in lines]
    out, start = [], 0
    for i in range(len(lines)):
        rolling = sum(h * (2 * k + 1) for k, h in enumerate(hashes[max(0, i - SPAN + 1) : i + 1][::-1])) & (1 << 64) - 1
        size = i + 1 - start
        if (rolling >> 20) % SPACING == 0 and size >= SHORTEST or size == LONGEST:
            out.append((start, i + 1))
            start = i + 1
    if out and len(lines) - start < SHORTEST:
        start, _ = out.pop()
    return [*out, (start, len(lines))]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of whole texts of bounded size, so that few lines are held at once."""
    for batch in batches:
        for row, end, _, _ in text_slices(batch.column("text")):
            yield batch.slice(row, end - row)


def _chunks(docs: DataFrame) -> DataFrame:
    """Multi-line chunks ``(row, start, stop, hash)`` of ``(row, text)``; ``stop`` is the line behind the chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows, starts, stops, hashes = [], [], [], []
            for i, text in enumerate(batch.column("text")):
                lines = (text.as_py() or "").encode().split(b"\n")
                for start, stop in cut_lines(lines):
                    if stop - start > 1:
                        rows.append(i)
                        starts.append(start)
                        stops.append(stop)
                        hashes.append(chunk_hash(b"\n".join(lines[start:stop])))
            yield pa.RecordBatch.from_arrays([
                batch.column("row").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int32()),
                pa.array(stops, pa.int32()), pa.array(hashes, pa.binary()),
            ], ["row", "start", "stop", "hash"])

    return docs.mapInArrow(run, "row {}, start int, stop int, hash binary".format(docs.schema["row"].dataType.simpleString()))


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct ``(hash, content)`` of the chunks listed beside each text."""
    for batch in _slices(batches):
        found = set()
        for text, chunks in zip(batch.column("text"), batch.column("chunks").to_pylist()):
            lines = text.as_py().encode().split(b"\n")
            found.update((c["hash"], b"\n".join(lines[c["start"] : c["stop"]])) for c in chunks)
        hashes, contents = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.binary()), pa.array(contents, pa.binary())], ["hash", "content"])


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``n_lines``, ``n_removed`` and ``kept``, the lines left."""
    spark = docs.sparkSession
    named = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("copy"))
    rows = docs.select(named.alias("row"), F.col(text).alias("text"))
    # Stored, because they are read to count and again to find the places.
    stored = run_dir(spark, "lines")
    _chunks(rows).write.parquet(stored)
    seen = spark.read.parquet(stored)
    place = F.struct("row", "start")
    repeated = seen.groupBy("hash").agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("first")).filter("times > 1")
    places = join_facts(seen, repeated.select("hash", "first"), "hash", place).withColumn("is_first", place == F.col("first"))

    listed = places.groupBy("row").agg(F.collect_list(F.struct("start", "stop", "hash")).alias("chunks"))
    contents = rows.join(listed, "row").select("text", "chunks").mapInArrow(_contents, "hash binary, content binary")
    unequal = contents.distinct().groupBy("hash").count().filter("count > 1").select("hash")
    later = places.filter(~F.col("is_first")).join(unequal, "hash", "left_anti")
    gone = later.groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("gone"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            total, removed, kept = [], [], []
            for value, chunks in zip(batch.column("text"), batch.column("gone").to_pylist()):
                text_ = value.as_py() or ""
                lines = text_.encode().split(b"\n") if text_ else []
                total.append(len(lines))
                for c in sorted(chunks or (), key=lambda c: -c["start"]):
                    del lines[c["start"] : c["stop"]]
                removed.append(total[-1] - len(lines))
                kept.append(b"\n".join(lines).decode())
            keys = batch.column("row").field("key")
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["key", "n_lines", "n_removed", "kept"],
            )

    kind = docs.schema[key].dataType.simpleString()
    out = rows.join(gone, "row", "left").mapInArrow(keep, "key {}, n_lines long, n_removed long, kept string".format(kind))
    return out.withColumnRenamed("key", key)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document of ``documents`` once repeated groups of lines are gone."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))
