"""Hard negatives for contrastive training: rows of another label that score just below a positive.

For each anchor the best other rows of its own label are its positives.  For each positive, the best
rows of other labels whose score lies between two shares of the positive's are its hard negatives.

Scores are inner products of quantised vectors, computed exactly and for many rows at once: a component
of all rows of a block is made non-negative and packed into one wide integer, a field for each row.  One
multiplication by the anchor's component multiplies every field; the sum over the components, read
field by field, holds the scores.

Rows are stored once with a number of their own, and dealt into blocks.  Anchors meet the rows of their
own label first, and the blocks of all rows once their positives are known.  Every block of rows meets
every group of anchors in a task of its own, and sends a few rows per anchor.

Rows with a null id or label, a null vector or any null or non-finite component take no part, and
vectors of different lengths don't meet.  Rows that share an id are separate rows; each of them may be
another's positive.  Ties go to the smaller id.  Scores are taken to fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import run_dir

SCALE = 256
ROWS = 1 << 13  # rows of a block
ANCHORS = 1 << 13  # anchors that meet a block at once


class PackedBlock:
    """Vectors of integers, packed so that one product scores them all."""

    def __init__(self, vectors: np.ndarray, largest: list[int]):
        """``largest`` bounds the size of each component of the anchors."""
        self.low = vectors.min(axis=0).tolist()
        spread = [high - low for high, low in zip(vectors.max(axis=0).tolist(), self.low)]
        self.bias = sum(a * s for a, s in zip(largest, spread))  # no sum is below its negative
        bits = (2 * self.bias).bit_length()
        kind = np.uint32 if bits <= 32 else np.uint64
        self.words = np.zeros((len(vectors), max(1, -(-bits // 64))), kind)
        self.packed = [self._pack(column.astype(np.uint64) - np.uint64(low % (1 << 64))) for column, low in zip(vectors.T, self.low)]
        self.lift = self._pack(np.ones(len(vectors), np.uint64)) * self.bias

    def _pack(self, values: np.ndarray) -> int:
        self.words[:, 0] = values
        return int.from_bytes(self.words.tobytes(), "little")

    def scores(self, anchor: list[int]) -> np.ndarray:
        """The inner product of each row with ``anchor``."""
        total, base = self.lift, -self.bias
        for factor, low, column in zip(anchor, self.low, self.packed):
            total += factor * column
            base += factor * low
        fields = np.frombuffer(total.to_bytes(self.words.nbytes, "little"), self.words.dtype)[:: self.words.shape[1]]
        return (fields.astype(np.uint64) + np.uint64(base % (1 << 64))).view(np.int64)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, highest first; the earlier of equal ones first."""
    if len(scores) > k:
        bar = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > bar)
        places = np.concatenate([above, np.flatnonzero(scores == bar)[: k - len(above)]])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((places, -scores[places]))]


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    floor: int = 50,
    ceiling: int = 95,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for rows where ``anchors`` holds.

    ``floor`` and ``ceiling`` are percentages of the positive's score, both included.
    """
    spark, stored = vectors.sparkSession, run_dir(vectors.sparkSession, "negatives")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & fine).select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
        F.size(vector).alias("size"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("v"),
        F.coalesce(anchors, F.lit(False)).alias("asks"),
    ).write.parquet(stored)
    rows = spark.read.parquet(stored)
    counts = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, groups = counts[0] // ROWS + 1, counts[1] // ANCHORS + 1
    deal = lambda n, seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    offered = rows.select("size", deal(blocks, 1).alias("block"), each(groups).alias("group"), "row", "id", "label", "v")
    anchored = spark.read.parquet(stored).filter("asks").select("size", deal(groups, 2).alias("group"), "row", "label", "v")

    def meet(questions: DataFrame, cells: list[str], answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        sent = questions.withColumn("block", each(blocks))
        return offered.groupBy(*cells).cogroup(sent.groupBy(*cells)).applyInArrow(answer, schema)

    def own_best(table: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        for anchor, scores, ids, numbers, _ in _scored(table, wanted):
            other = numbers != anchor["row"]
            scores, ids = scores[other], ids[other]
            found += [(anchor["row"], int(ids[i]), int(scores[i])) for i in best(scores, positives)]
        return _table(found, ["row", "positive_id", "positive_score"])

    def near_misses(table: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        for anchor, scores, ids, _, other in _scored(table, wanted):
            scores, ids = scores[other], ids[other]
            for nr, limit in enumerate(anchor["limits"]):
                right = np.flatnonzero((scores >= -(-limit * floor // 100)) & (scores <= limit * ceiling // 100))
                found += [(anchor["row"], nr, int(ids[i]), int(scores[i])) for i in right[best(scores[right], negatives)]]
        return _table(found, ["row", "nr", "negative_id", "negative_score"])

    first = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id")
    own = meet(anchored, ["size", "label", "block", "group"], own_best, "row long, positive_id long, positive_score long")
    own = own.withColumn("nr", F.row_number().over(first) - 1).filter(F.col("nr") < positives)
    own.write.parquet(stored + "-positives")
    own = spark.read.parquet(stored + "-positives")
    limits = own.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("nr", "positive_score"))).alias("p"))
    questions = anchored.join(limits, "row").select(*anchored.columns, F.col("p.positive_score").alias("limits"))
    misses = meet(questions, ["size", "block", "group"], near_misses, "row long, nr int, negative_id long, negative_score long")
    nearest = Window.partitionBy("row", "nr").orderBy(F.desc("negative_score"), "negative_id")
    misses = misses.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= negatives)
    names = rows.filter("asks").select("row", F.col("id").alias("anchor_id"))
    return misses.join(own, ["row", "nr"]).join(names, "row").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _scored(table: pa.Table, wanted: pa.Table) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per anchor the scores, ids and numbers of a block's rows, by id, and which rows have another label."""
    if not table.num_rows or not wanted.num_rows:
        return
    table = table.sort_by([("id", "ascending"), ("row", "ascending")])
    size = table.column("size")[0].as_py()
    matrix = lambda t: t.column("v").combine_chunks().flatten().to_numpy().reshape(t.num_rows, size)
    asked = matrix(wanted)
    largest = [max(high, -low) for high, low in zip(asked.max(axis=0).tolist(), asked.min(axis=0).tolist())]
    block = PackedBlock(matrix(table), [max(0, x) for x in largest])
    ids, numbers = table.column("id").to_numpy(), table.column("row").to_numpy()
    labels = table.column("label").combine_chunks().dictionary_encode()
    codes, known = labels.indices.to_numpy(), {x: i for i, x in enumerate(labels.dictionary.to_pylist())}
    for anchor, vector in zip(wanted.drop_columns(["v"]).to_pylist(), asked.tolist()):
        yield anchor, block.scores(vector), ids, numbers, codes != known.get(anchor["label"], -1)


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = np.array(found, np.int64).reshape(-1, len(names)).T
    return pa.table({n: pa.array(c, pa.int32() if n == "nr" else pa.int64()) for n, c in zip(names, columns)})
