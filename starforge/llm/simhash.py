"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

Fingerprints are made in one map pass.  Documents with equal fingerprints are one
node, so a group of copies costs one row from there on.  Links between different
fingerprints are found by the generalised pigeonhole principle: the 64 bits are cut
into parts, correlated bits together, and part i gets its own threshold t(i) with
sum(t(i) + 1) = max_distance + 1.  Two fingerprints within max_distance then agree
on some part up to that part's threshold.  The number of parts and the thresholds
are those with the least estimated work, found by dynamic programming over counts
of part values that cover all fingerprints.  Each fingerprint is indexed under the
value of each part and probes the values within the threshold; every candidate is
verified on all 64 bits.

A task never emits all links of a crowded value: it reduces them to a spanning
forest first, which keeps every connection.  Null and empty texts have no words;
their fingerprint is zero and links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.skew import join_facts
from starforge.llm.words import NOT_SPACE, find_words, text_slices
from starforge.operators.graph import connected_components
from starforge.session import materialize, read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_BITS = 64
_LONGEST_SUM = 65_535  # shingles whose bits fit a 16-bit counter
_PAIRS = 1 << 21  # candidates compared at once


def _fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """The fingerprint of each text, as unsigned 64-bit integers."""
    words = find_words(data, offsets, NOT_SPACE, lower=True)
    n_texts, counts = len(offsets) - 1, words.counts
    # Words side by side with one space after each, so that a shingle is one range of bytes.
    lengths = words.ends - words.starts
    starts = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths + 1, out=starts[1:])
    joined = np.full(starts[-1], 0x20, np.uint8)
    source = np.repeat(words.starts - starts[:-1], lengths)
    place = np.arange(lengths.sum()) + np.repeat(np.arange(len(lengths)), lengths)
    joined[place] = words.data[place + source]
    raw = joined.tobytes()

    per_text = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(per_text)])
    total = int(first[-1])
    out = np.zeros(n_texts, np.uint64)
    if not total:
        return out
    owner = np.repeat(np.arange(n_texts), per_text)
    begin = np.arange(total) - first[owner] + words.first[owner]
    last = np.minimum(begin + shingle, words.first[owner + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(raw[a:b], 42) for a, b in zip(starts[begin].tolist(), (starts[last] - 1).tolist())), np.uint64, total
    )
    # Four 16-bit counters share one integer; long texts are summed in pieces.
    pieces = np.union1d(first[:-1][per_text > 0], np.arange(0, total, _LONGEST_SUM))
    ones = np.zeros((_BITS, n_texts), np.int64)
    for bit in range(16):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0001000100010001), pieces)
        for lane in range(4):
            np.add.at(ones[bit + 16 * lane], owner[pieces], ((sums >> np.uint64(16 * lane)) & np.uint64(0xFFFF)).astype(np.int64))
    for bit in range(_BITS):
        out |= (2 * ones[bit] > per_text).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(key, fingerprint)`` per document; the fingerprint is a signed 64-bit integer."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text")):
                made = _fingerprints(data, offsets, shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(row, end - row), pa.array(made)], ["key", "fingerprint"]
                )

    return rows.mapInArrow(run, "key {}, fingerprint long".format(kind))


def bit_correlations(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and the 64 x 64 correlations of their bits, over all of them."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros((_BITS, _BITS)), 0
        for frame in frames:
            values = frame["fingerprint"].to_numpy()
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        yield pd.DataFrame({"cell": np.arange(_BITS * _BITS + 1), "n": [*total.ravel().astype(int), n]})

    sums = prints.mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(_BITS * _BITS + 1)
    for row in sums.collect():
        cells[row.cell] = row.n
    n = int(cells[-1])
    both = cells[:-1].reshape(_BITS, _BITS) / max(n, 1)
    mean = np.diag(both)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    return n, np.abs((both - np.outer(mean, mean)) / np.outer(spread, spread))


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` even groups, each grown from the most correlated bits left."""
    left, groups = set(range(_BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        rest = sorted(left)
        group = [max(rest, key=lambda b: correlation[b, rest].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: correlation[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate_thresholds(work: list[list[float]], max_distance: int) -> tuple[float, list[int]]:
    """Least total work with sum(t + 1) = max_distance + 1; work[i][t + 1] is that of part i at t >= -1."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for costs in work:
        reached: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for step, more in enumerate(costs):
                total = used + step
                if total <= max_distance + 1 and (total not in reached or cost + more < reached[total][0]):
                    reached[total] = (cost + more, [*chosen, step - 1])
        best = reached
    return best[max_distance + 1]


def _part_value(column: str, bits: list[int]):
    """The given bits of a column, side by side."""
    value = F.lit(0).cast("long")
    for place, bit in enumerate(bits):
        moved = F.shiftrightunsigned(F.col(column), bit).bitwiseAND(F.lit(1).cast("long"))
        value = value.bitwiseOR(F.shiftleft(moved, place))
    return value


def choose_parts(prints: DataFrame, max_distance: int) -> list[tuple[list[int], int]]:
    """The parts to index: their bits and thresholds, for the least estimated work."""
    n, correlation = bit_correlations(prints)
    plans = {m: group_bits(correlation, m) for m in range(2, max_distance + 2)}
    values = F.explode(
        F.array(*[
            F.struct(F.lit(m).alias("m"), F.lit(i).alias("i"), _part_value("fingerprint", bits).alias("value"))
            for m, groups in plans.items() for i, bits in enumerate(groups)
        ])
    )
    crowds = prints.select(values.alias("p")).groupBy("p.m", "p.i", "p.value").agg(F.count(F.lit(1)).alias("n"))
    squares = crowds.groupBy("m", "i").agg(F.sum(F.col("n").cast("double") * F.col("n")).alias("pairs")).collect()
    pairs = {(r.m, r.i): r.pairs for r in squares}
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for m, groups in plans.items():
        work = []
        for i, bits in enumerate(groups):
            costs = [0.0]
            for t in range(3):  # beyond two flipped bits a part has too many neighbours to probe
                near = sum(comb(len(bits), k) for k in range(t + 1))
                costs.append(40.0 * n * near + pairs.get((m, i), 0.0) * near)
            work.append(costs)
        cost, thresholds = allocate_thresholds(work, max_distance)
        if best is None or cost < best[0]:
            best = cost, [(b, t) for b, t in zip(groups, thresholds) if t >= 0]
    assert best is not None
    return best[1]


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one link from each value to the least value it is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        np.minimum.at(new, label[x], low)
        np.minimum.at(new, label[y], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _links(values: np.ndarray, prints: np.ndarray, own: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links between fingerprints that meet under a part value."""
    order = np.argsort(values[own], kind="stable")
    index_values, index_prints = values[own][order], prints[own][order]
    low = np.searchsorted(index_values, values, side="left")
    sizes = np.searchsorted(index_values, values, side="right") - low
    ends = np.cumsum(sizes)
    a, b, held = [], [], 0
    row = 0
    while row < len(values):
        done = int(ends[row - 1]) if row else 0
        end = max(row + 1, int(np.searchsorted(ends, done + _PAIRS, side="right")))
        probe = np.repeat(np.arange(row, end), sizes[row:end])
        at = np.arange(len(probe)) - np.repeat(ends[row:end] - sizes[row:end] - done, sizes[row:end]) + low[probe]
        x, y = prints[probe], index_prints[at]
        near = (np.bitwise_count(x ^ y) <= max_distance) & (x != y)
        a.append(x[near])
        b.append(y[near])
        held += int(near.sum())
        if held > _PAIRS:
            x, y = _forest(np.concatenate(a), np.concatenate(b))
            a, b, held = [x], [y], 0
        row = end
    return _forest(np.concatenate(a), np.concatenate(b)) if held or a else (prints[:0], prints[:0])


def near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_distance`` bits."""
    parts = choose_parts(prints, max_distance)
    buckets = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = None
    for i, (bits, threshold) in enumerate(parts):
        value = _part_value("fingerprint", bits)
        flips = [0] + [sum(1 << k for k in c) for t in range(1, threshold + 1) for c in combinations(range(len(bits)), t)]
        near = prints.select(
            "fingerprint", value.alias("value"), F.explode(F.array(*[F.lit(x).cast("long") for x in flips])).alias("flip")
        ).select(
            F.lit(i).alias("part"), F.col("value").bitwiseXOR(F.col("flip")).alias("value"), "fingerprint",
            (F.col("flip") == 0).alias("own"),
        )
        rows = near if rows is None else rows.unionByName(near)
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("part", "value"), F.lit(buckets * 4)).cast("int"))

    def verify(table: pa.Table) -> pa.Table:
        part = table.column("part").to_numpy()
        value = table.column("value").to_numpy()
        prints_, own = table.column("fingerprint").to_numpy().view(np.uint64), table.column("own").to_numpy()
        a, b = [], []
        for i in np.unique(part):
            here = part == i
            x, y = _links(value[here], prints_[here], own[here], max_distance)
            a.append(x)
            b.append(y)
        x, y = _forest(np.concatenate(a), np.concatenate(b))
        return pa.table({"a": x.view(np.int64), "b": y.view(np.int64)})

    return dealt.groupBy("bucket").applyInArrow(verify, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``(key, fingerprint, component_id)`` per document; the id is the component's least key."""
    made = materialize(fingerprints(docs, key, text, shingle))
    nodes = materialize(made.groupBy("fingerprint").agg(F.min("key").alias("least")))
    links = near_fingerprints(nodes.select("fingerprint"), max_distance)
    joined = connected_components(nodes.select("fingerprint"), links, "fingerprint", "a", "b")
    least = (
        joined.join(nodes, "fingerprint")
        .select("fingerprint", "component", "least")
    )
    # A component of one fingerprint needs no further look: its least key is known.
    first = least.groupBy("component").agg(F.min("least").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    known = join_facts(least, first.select("component", "first"), "component", F.col("fingerprint"), "left")
    labels = known.select("fingerprint", F.when(F.col("first").isNull(), F.col("least")).otherwise(F.col("first")).alias("component_id"))
    return made.join(labels, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document of ``documents``."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
