"""Mixing sources to target weights by Pareto order sampling.

A document's size is its number of words.  Sources share the total size by weight, none
beyond ``max_copies`` times its own size; what is cut off is shared again by weight.  A
source whose target is r times its size takes floor(r) whole copies of each document for
certain.  The rest is a sample of fixed size: documents are ranked by random odds divided
by the odds of their inclusion probability, and taken in that order until the source's
words reach the target.  Inclusion leans towards longer documents, so that the mix keeps
coherent text; the lean is bounded so that expected words stay on target.

Only DataFrame functions are used.  A source is never ranked in one task: its words are summed in
``2 ** DIGITS`` ranges of rank, then again within the range in which the target falls, and only the few
documents of that finer range are ordered.  The last place goes to the document that brings the source
nearest to its target.  So a few numbers per source decide every row, and texts are not moved to mix
them.  The random numbers are hashes of key and text, so reruns agree.

A null or empty text has size 0 and is left out unless whole copies are certain.  A null source is a
source of its own, the last.  Rows that share a key are drawn apart if their texts differ; rows alike in
key, source and text are taken together.  No documents give an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.session import materialize, read_table

MAX_COPIES = 3
WEIGHTS = (1.0, 2.0, 3.0)
DIGITS = 12  # binary digits of rank told apart in one pass
PLACES = 48  # binary digits of a rank
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: list[tuple[str | None, int]], weights: tuple[float, ...], max_copies: int) -> dict[str | None, float]:
    """Each source's target size; sources in code point order take the weights in turn."""
    order = sorted(sizes, key=lambda s: (s[0] is None, (s[0] or "").encode()))
    left = {source: (weights[i % len(weights)], size) for i, (source, size) in enumerate(order)}
    room, targets = float(sum(size for _, size in order)), {}
    while left:
        share = room / sum(w for w, _ in left.values())
        full = [s for s, (w, size) in left.items() if w * share > max_copies * size]
        if not full:
            return targets | {s: w * share for s, (w, _) in left.items()}
        for s in full:
            targets[s] = float(max_copies * left.pop(s)[1])
            room -= targets[s]
    return targets


def _sized(docs: DataFrame, key: str, text: str, source: str) -> list[Column]:
    """What the draw needs to know of a row; ``id`` tells rows apart."""
    return [
        F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("copy")).alias("id"),
        F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"),
    ]


def _lean() -> Column:
    """How much a document's length favours it, from 0 to 1."""
    return F.col("size") / (F.col("size") + F.lit(500.0))


def _of_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the few numbers kept for their source."""
    return rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")


def _ranked(rows: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """``rows`` with their source's numbers and ``rank``, a whole number; low ranks are taken first."""
    # Inclusion averages to `part` over the source's words and stays inside (0, 1).
    chance = F.col("part") + F.least("part", 1 - F.col("part")) * 0.5 * (_lean() - F.col("mean"))
    chance = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), chance))
    draw = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    odds = (draw / (1 - draw)) / (chance / (1 - chance))
    rank = F.least(F.floor(odds / (1 + odds) * float(1 << PLACES)), F.lit((1 << PLACES) - 1))
    return _of_source(rows, sources).withColumn("rank", rank.cast("long"))


def _plan(rows: DataFrame, weights: tuple[float, ...], max_copies: int, seed: int) -> DataFrame:
    """For each source ``s`` its size, target, whole copies and which rows get one more.

    These are the rows up to ``last`` in order of rank and id, and the row ``extra``.
    """
    stats = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * _lean()).alias("leaning")).collect()
    targets = share_targets([(r.source, r.source_size) for r in stats], weights, max_copies)
    plan = []
    for r in stats:
        ratio = targets[r.source] / r.source_size if r.source_size else 0.0
        whole = min(int(ratio + 1e-12), max_copies)
        mean = r.leaning / r.source_size if r.source_size else 0.0
        plan.append((r.source, r.source_size, targets[r.source], whole, max(ratio - whole, 0.0), mean))
    sources = rows.sparkSession.createDataFrame(
        plan, "s string, source_size long, target double, whole int, part double, mean double"
    )
    ranked = _ranked(rows, sources, seed).withColumn("need", F.col("part") * F.col("source_size")).select("id", "source", "size", "rank", "need")

    # The range of ranks in which the need is met, and the words before it.
    met = sources.select("s", F.lit(0).cast("long").alias("range"), F.lit(0).cast("long").alias("before"))
    for shift in (PLACES - DIGITS, PLACES - 2 * DIGITS):
        inside = _of_source(ranked, met).filter(F.shiftright("rank", shift + DIGITS) == F.col("range"))
        words = inside.groupBy("source", F.shiftright("rank", shift).alias("finer")).agg(
            F.sum("size").alias("words"), F.first("before").alias("before"), F.first("need").alias("need")
        )
        earlier = Window.partitionBy("source").orderBy("finer").rowsBetween(Window.unboundedPreceding, -1)
        before = words.withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        first = before.filter((F.col("before") < F.col("need")) & (F.col("before") + F.col("words") >= F.col("need")))
        met = materialize(
            first.groupBy("source").agg(F.min(F.struct("finer", "before")).alias("m"))
            .select(F.col("source").alias("s"), F.col("m.finer").alias("range"), F.col("m.before").alias("before"))
        )
    finest = F.shiftright("rank", PLACES - 2 * DIGITS)
    at = F.struct("rank", "id")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "id"))
    edge = _of_source(ranked, met).filter(finest == F.col("range")).withColumn("words", F.col("before") + running)
    last = edge.filter("words <= need").groupBy("source").agg(F.max(at).alias("last"), F.max("words").alias("taken"))
    cut = materialize(
        met.join(last, F.col("s").eqNullSafe(F.col("source")), "left")
        .select("s", "range", "last", F.coalesce("taken", "before").alias("taken"))
    )
    # Of the rows left, the one that brings the source nearest to its target.
    gap = F.col("need") - F.col("taken")
    off = F.abs(F.col("size") - gap)
    left = _of_source(ranked, cut).filter((finest > F.col("range")) | ((finest == F.col("range")) & F.coalesce(at > F.col("last"), F.lit(True))))
    extra = left.filter((F.col("size") > 0) & (off < gap)).groupBy("source").agg(F.min(F.struct(off.alias("off"), at.alias("at"))).alias("e"))
    extra = extra.select(F.col("source").alias("s"), F.col("e.at").alias("extra"))
    known = _of_source(sources.withColumnRenamed("s", "source"), cut.select("s", "range", "last"))
    return materialize(_of_source(known, extra).withColumnRenamed("source", "s"))


def _copies(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``rows`` with their source's numbers and ``copies``."""
    at = F.struct("rank", "id")
    more = (F.shiftright("rank", PLACES - 2 * DIGITS) < F.col("range")) | (at <= F.col("last")) | (at == F.col("extra"))
    return _ranked(rows, plan, seed).withColumn("copies", F.col("whole") + F.coalesce(more, F.lit(False)).cast("int"))


def pareto_mix(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    seed: int = 17,
) -> DataFrame:
    """Per document: ``key``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` it gets in the mix.

    The number of sources has to fit on the driver, as their targets are settled there.
    """
    # Texts are read and counted once; a few numbers per document go on.
    rows = materialize(docs.select(*_sized(docs, key, text, source)))
    found = _copies(rows, _plan(rows, weights, max_copies, seed), seed)
    return found.select(F.col("id.key").alias(key), "source", "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    seed: int = 17,
) -> DataFrame:
    """The mix itself: ``docs`` with all columns, each row as often as it was taken."""
    sized = _sized(docs, key, text, source)
    plan = _plan(materialize(docs.select(*sized)), weights, max_copies, seed)
    taken = _copies(docs.select(F.struct("*").alias("row"), *sized), plan, seed).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a weighted mix takes of every document of ``documents``."""
    mixed = pareto_mix(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
