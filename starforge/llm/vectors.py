"""Exact nearest vectors by inner product from a bit-sliced index.

Vectors are quantised to integers and dealt into blocks of rows.  Each attribute of a block is
kept as bit slices: one bitmap over the rows for each binary digit.  A query multiplies and
adds slices with bitmap arithmetic, which leaves the scores of all rows as slices too.  Going
from the most significant slice down, rows are taken while at most ``k`` stand out; the rows
left at the boundary tie, and the smallest ids among them fill up.  Results are exact.

Every block of rows meets every group of queries in a task of its own, and sends ``k`` rows
per query at most.  Queries are copied for each block; rows only once in ``QUERIES`` queries.

Rows that share an id are never neighbours of each other.  Each is a query of its own, unless the
vectors are equal too, and a neighbour of others in its own right.  Vectors that are null or hold null or non-finite components take no part,
and vectors of different lengths don't meet.  Components may take 62 bits once quantised;
scores are taken to fit 64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.session import read_table

SCALE = 256
ROWS = 1 << 15
QUERIES = 1 << 15


def _slices(values: np.ndarray) -> np.ndarray:
    """Bitmaps over the rows, one for each binary digit of non-negative values."""
    digits = max(1, int(values.max()).bit_length())
    padded = np.zeros(-(-len(values) // 64) * 64, np.int64)
    padded[: len(values)] = values
    return np.stack([np.packbits((padded >> k & 1).astype(bool), bitorder="little").view(np.uint64) for k in range(digits)])


def _add(columns: dict[int, list[np.ndarray]]) -> dict[int, np.ndarray]:
    """Sum bitmaps that stand for powers of two: columns[p] holds those worth 2**p."""
    total, power = {}, min(columns, default=0)
    while columns:
        maps = columns.pop(power, None)
        if maps is not None:
            rows = np.concatenate(maps)
            carries = []
            while len(rows) > 1:
                third = len(rows) // 3
                if third:
                    a, b, c, rest = rows[:third], rows[third : 2 * third], rows[2 * third : 3 * third], rows[3 * third :]
                    odd = a ^ b
                    carries.append((a & b) | (odd & c))
                    rows = np.concatenate([odd ^ c, rest])
                else:
                    carries.append(rows[:1] & rows[1:])
                    rows = rows[:1] ^ rows[1:]
            total[power] = rows[0]
            if carries:
                columns.setdefault(power + 1, []).extend(carries)
        power += 1
    return total


def _top(total: dict[int, np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the k highest sums among ``rows`` (a bitmap); ties go to the lowest numbers."""
    count = lambda bits: int(np.bitwise_count(bits).sum())
    sure, open_ = np.zeros_like(rows), rows
    for power in sorted(total, reverse=True):
        more = sure | (open_ & total[power])
        n = count(more)
        if n > k:
            open_ = open_ & total[power]
        else:
            sure, open_ = more, open_ & ~total[power]
            if n == k:
                break
    numbers = lambda bits: np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
    chosen = numbers(sure)
    return np.concatenate([chosen, numbers(open_)[: k - len(chosen)]])


def search_block(ids: np.ndarray, values: np.ndarray, queries: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query's place, row id, score) of each query's k best rows; ``ids`` ascend, a query's own id takes no part."""
    low = values.min(axis=0)
    slices = [_slices(values[:, d] - low[d]) for d in range(values.shape[1])]
    inverse = [~s for s in slices]
    full = np.zeros(slices[0].shape[1] * 64, bool)
    full[: len(ids)] = True
    out = []
    for number, (query, vector) in enumerate(zip(queries.tolist(), vectors.tolist())):
        base, columns = 0, {}
        for d, factor in enumerate(vector):
            # A negative factor adds the slices' complements: -u = ~u - (2**digits - 1).
            base += factor * int(low[d]) - (0 if factor > 0 else -factor * ((1 << len(slices[d])) - 1))
            maps, size, place = slices[d] if factor > 0 else inverse[d], abs(factor), 0
            while size:
                if size & 1:
                    for digit in range(len(maps)):
                        columns.setdefault(place + digit, []).append(maps[digit : digit + 1])
                size, place = size >> 1, place + 1
        total = _add(columns)
        own = np.searchsorted(ids, [query, query + 1])
        others = full.copy()
        others[own[0] : own[1]] = False
        for row in _top(total, np.packbits(others, bitorder="little").view(np.uint64), k).tolist():
            score = base + sum(1 << p for p, bits in total.items() if int(bits[row >> 6]) >> (row & 63) & 1)
            out.append((number, int(ids[row]), score))
    return out


def nearest(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, key, score)``: the k best other rows for each row where ``queries`` holds."""
    number = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.filter(F.col(key).isNotNull() & fine & (F.size(vector) > 0)).select(
        F.col(key).cast("long").alias("id"), F.size(vector).alias("size"), number.alias("v"), queries.alias("asks")
    )
    counts = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, groups = counts[0] // ROWS + 1, counts[1] // QUERIES + 1
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = usable.select("size", deal(blocks, 1).alias("block"), each(groups).alias("group"), "id", "v")
    asked = usable.filter("asks").dropDuplicates(["id", "v"]).select("size", each(blocks).alias("block"), deal(groups, 2).alias("group"), "id", "v", F.xxhash64("v").alias("copy"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table.column("v").combine_chunks().flatten().to_numpy().astype(np.int64)
        return table.column("id").to_numpy(), flat.reshape(table.num_rows, -1)

    def search(table: pa.Table, wanted: pa.Table) -> pa.Table:
        found = search_block(*matrix(table.sort_by("id")), *matrix(wanted), k) if table.num_rows and wanted.num_rows else []
        best = np.array(found, np.int64).reshape(-1, 3)
        asks = wanted.select(["id", "copy"]).take(pa.array(best[:, 0]))
        return pa.table({"query_id": asks["id"], "copy": asks["copy"], "id": best[:, 1], "score": best[:, 2]})

    cells = ["size", "block", "group"]
    found = rows.groupBy(*cells).cogroup(asked.groupBy(*cells)).applyInArrow(search, "query_id long, copy long, id long, score long")
    order = Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other rows of ``embeddings`` for every row whose id 50 divides."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
