"""Numbering, ranking and surrogate keys.

``global_row_number`` gives gap-free ids over a whole table without moving
every row into one partition: the table is range-sorted across the cluster,
each partition counts its rows, and a prefix sum over the (few) partition
counts gives each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions._cols import col_of
from starforge.session import materialize

_LOCAL_BITS = 33


def global_row_number(
    df: DataFrame, order_by: Sequence, name: str = "row_id", start: int = 1
) -> DataFrame:
    """Add ``name`` numbering all rows ``start, start+1, ...`` in ``order_by`` order.

    Rows tied on ``order_by`` get distinct numbers in an unspecified order.
    The sorted table is checkpointed once so that the partition counts and
    the numbered rows come from the same materialised data.
    """
    sorted_rows = materialize(
        df.orderBy(*[col_of(c) for c in order_by]).withColumn(
            "__mono", F.monotonically_increasing_id()
        )
    )
    part = F.shiftright(F.col("__mono"), _LOCAL_BITS)
    local = F.col("__mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = sorted_rows.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a bounded table, safe to number in one place and broadcast.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    numbered = sorted_rows.join(F.broadcast(offsets), part == F.col("__part"))
    return numbered.withColumn(
        name, (F.col("__offset") + local + F.lit(start)).cast("long")
    ).drop("__mono", "__part", "__offset")


def number_within(df: DataFrame, by: Sequence[str], order_by: Sequence, name: str) -> DataFrame:
    """Add ``name`` numbering the rows of each group 1, 2, ... in ``order_by`` order.

    Groups may be of any size: the table is sorted across the cluster, and each partition's part of
    a group continues from the parts before it.  NULL is a group like any other.
    """
    part = F.shiftright("__mono", _LOCAL_BITS)
    rows = materialize(df.orderBy(*by, *order_by).withColumn("__mono", F.monotonically_increasing_id()))
    runs = rows.groupBy(part.alias("__part"), *by).agg(F.min("__mono").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "__part", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"), *[F.col(c).alias("__by_" + c) for c in by]
    )
    same = part == F.col("__part")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col("__by_" + c))
    number = F.col("__before") + F.col("__mono") - F.col("__first") + 1
    return rows.join(runs, same).select(*df.columns, number.alias(name))


def rank_within(
    df: DataFrame, by: Sequence[str], rankings: dict[str, Sequence[Column]]
) -> DataFrame:
    """Add one ``row_number`` column per entry of ``rankings`` within ``by`` groups."""
    out = df
    for name, order in rankings.items():
        out = out.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return out


def assign_surrogate_keys(
    rows: DataFrame,
    existing: DataFrame | None,
    natural_key: Sequence[str],
    key: str,
    order_by: Sequence,
    high_water: int | None = None,
) -> tuple[DataFrame, int]:
    """Merge ``rows`` into a keyed table, keeping keys stable across loads.

    Natural keys already in ``existing`` keep their surrogate key and stored
    values; keys missing from ``rows`` are dropped; new natural keys receive
    ``high_water + 1, + 2, ...`` in ``order_by`` order.  ``high_water`` is the
    largest key ever issued; when omitted the largest key in ``existing`` is
    used.  Returns the new table and the new high-water mark, so deleted
    keys are never issued again.
    """
    nk = list(natural_key)
    if existing is None:
        hwm = 0 if high_water is None else high_water
        fresh = global_row_number(rows, order_by, name=key, start=hwm + 1)
        table = fresh.select(key, *[c for c in rows.columns])
    else:
        cols = [c for c in existing.columns]
        kept = existing.join(rows.select(*nk).distinct(), nk, "left_semi")
        new = rows.join(existing.select(*nk), nk, "left_anti")
        seen = existing.agg(F.max(key)).first()[0] or 0
        hwm = max(seen, high_water or 0)
        numbered = global_row_number(new, order_by, name=key, start=hwm + 1)
        table = kept.select(*cols).unionByName(numbered.select(*cols))
    top = table.agg(F.max(key)).first()[0]
    return table, max(hwm, top or 0)
