"""MERGE on immutable DataFrames: upsert, sync, full merge and change capture.

Each operator takes the current ``target`` and a ``source`` keyed by
``on`` and returns the new target; none mutates storage.  Keys use plain
equality, so NULL keys never match.  A source holding two rows for one key
is rejected, as a SQL MERGE would reject it.  A source NULL overwrites the
target value (no ``coalesce``), and a match counts as an update even when
nothing differs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import global_row_number, number_within


class DuplicateSourceKeyError(ValueError):
    """The merge source holds more than one row for a key."""


def check_unique_source(source: DataFrame, on: Sequence[str]) -> None:
    """Raise ``DuplicateSourceKeyError`` when two source rows share a key."""
    keyed = F.lit(True)
    for k in on:
        keyed = keyed & F.col(k).isNotNull()
    dup = source.filter(keyed).groupBy(*on).count().filter("count > 1").limit(1).collect()
    if dup:
        raise DuplicateSourceKeyError(
            "merge source has several rows for key {}".format({k: dup[0][k] for k in on})
        )


def _joined(target: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    t = target.select(*[F.col(c).alias("t__" + c) for c in target.columns], F.lit(True).alias("__in_t"))
    s = source.select(*[F.col(c).alias("s__" + c) for c in source.columns], F.lit(True).alias("__in_s"))
    cond = None
    for k in on:
        c = F.col("t__" + k) == F.col("s__" + k)
        cond = c if cond is None else cond & c
    return t.join(s, cond, "full_outer").withColumn(
        "__action",
        F.when(F.col("__in_t").isNotNull() & F.col("__in_s").isNotNull(), F.lit("UPDATE"))
        .when(F.col("__in_s").isNotNull(), F.lit("INSERT"))
        .otherwise(F.lit("KEEP")),
    )


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    stamp: Mapping[str, Column] | None = None,
    check: bool = True,
) -> DataFrame:
    """Update matched rows from the source, insert new keys, keep the rest.

    ``stamp`` sets columns (such as a modified date) on updated and
    inserted rows.  Columns absent from the source keep their target value
    on update and are NULL on insert.
    """
    if check:
        check_unique_source(source, on)
    stamp = dict(stamp or {})
    j = _joined(target, source, on)
    changed = F.col("__action") != "KEEP"
    cols = []
    for c in target.columns:
        if c in stamp:
            v = F.when(changed, stamp[c]).otherwise(F.col("t__" + c))
        elif c in source.columns:
            v = F.when(changed, F.col("s__" + c)).otherwise(F.col("t__" + c))
        else:
            v = F.col("t__" + c)
        cols.append(v.alias(c))
    return j.select(*cols)


def merge_sync(target: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Insert new keys and delete absent ones; matched rows keep their values.

    An empty source empties the target.
    """
    keys = source.select(*on).distinct()
    kept = target.join(keys, list(on), "left_semi")
    new = source.join(target.select(*on), list(on), "left_anti").select(*target.columns)
    return kept.unionByName(new)


def merge_full(
    target: DataFrame, source: DataFrame, on: Sequence[str], update: Sequence[str], check: bool = True
) -> DataFrame:
    """Update the ``update`` columns of matches, delete absent rows, insert new keys."""
    if check:
        check_unique_source(source, on)
    j = _joined(target, source, on).filter(F.col("__action") != "KEEP")
    cols = []
    for c in target.columns:
        if c in on:
            v = F.coalesce(F.col("t__" + c), F.col("s__" + c))
        elif c in update:
            v = F.col("s__" + c)
        else:
            v = F.when(F.col("__action") == "UPDATE", F.col("t__" + c)).otherwise(
                F.col("s__" + c) if c in source.columns else F.lit(None)
            )
        cols.append(v.alias(c))
    return j.select(*cols)


def before_after(target: DataFrame, source: DataFrame, on: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Upsert report: action plus ``old_`` and ``new_`` values of each affected key."""
    j = _joined(target, source, on).filter(F.col("__action") != "KEEP")
    pairs = []
    for c in values:
        pairs += [F.col("t__" + c).alias("old_" + c), F.col("s__" + c).alias("new_" + c)]
    return j.select(*[F.col("s__" + k).alias(k) for k in on], F.col("__action").alias("action"), *pairs)


def row_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's content; NULL counts as a value of its own."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def merge_by_content(
    target: DataFrame, source: DataFrame, columns: Sequence[str], key: str, high_water: int
) -> DataFrame:
    """Compare a keyed table with a new load of the whole of it, row by row and by content alone.

    Equal rows pair one to one, so repeated rows count.  Returns ``key``, ``action`` and ``columns``:
    ``kept`` for each pair and ``deleted`` for target rows without a partner, both under their stored
    key, and ``inserted`` for new source rows, whose keys follow ``high_water``.
    """
    hashed = lambda rows: rows.withColumn("__hash", row_hash(columns))
    old = number_within(hashed(target.select(key, *columns)), ["__hash"], [key], "__nr")
    new = number_within(hashed(source.select(*columns)), ["__hash"], [], "__nr")
    values = lambda rows, side: rows.select("__hash", "__nr", F.struct(*[c for c in rows.columns if not c.startswith("__")]).alias(side))
    pairs = values(old, "__old").join(values(new, "__new"), ["__hash", "__nr"], "full_outer")
    stored = pairs.filter(F.col("__old").isNotNull()).select(
        F.col("__old." + key).alias(key), F.when(F.col("__new").isNull(), "deleted").otherwise("kept").alias("action"),
        *[F.col("__old." + c).alias(c) for c in columns],
    )
    fresh = pairs.filter(F.col("__old").isNull()).select("__hash", "__nr", "__new.*")
    fresh = global_row_number(fresh, ["__hash", "__nr"], name=key, start=high_water + 1)
    return stored.unionByName(fresh.select(key, F.lit("inserted").alias("action"), *columns))
