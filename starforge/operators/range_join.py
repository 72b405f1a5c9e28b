"""Joins on ranges: points in intervals, and intervals that overlap.

Each interval goes to the level of time bins that are at least as long as it is, where it touches two
bins at most, however long it is.  A point looks in its one bin of each level that holds intervals.  So
both joins are plain equality joins on a level and a bin, and nothing is expanded day by day.

Bounds are inclusive, and numbers, dates or timestamps of one type.  Intervals with a NULL bound or an
end before their start hold nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _number(df: DataFrame, column: str) -> Column:
    """A bound as a whole number that keeps its order; numbers are rounded down."""
    kind = df.schema[column].dataType.typeName()
    if kind == "date":
        return F.unix_date(column).cast("long")
    if kind == "timestamp_ntz":
        return F.unix_micros(F.to_utc_timestamp(F.col(column).cast("timestamp"), F.current_timezone()))
    return F.unix_micros(column) if kind == "timestamp" else F.floor(column).cast("long")


def _binned(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """The intervals once for each of the one or two bins that they touch."""
    first, last = _number(intervals, start), _number(intervals, end)
    # Bins of 2**level; the binary digits of the length give the first level that is long enough.
    level = F.length(F.regexp_replace(F.bin(last - first), "^0+", ""))
    bins = lambda at: F.call_function("shiftright", at, F.col("__level"))
    held = intervals.filter(F.col(start) <= F.col(end)).withColumn("__level", level)
    return held.withColumn("__bin", F.explode(F.array_distinct(F.array(bins(first), bins(last)))))


def range_join(points: DataFrame, intervals: DataFrame, at: str, start: str, end: str, how: str = "inner") -> DataFrame:
    """Pairs of a point and an interval that holds it; ``how="left"`` keeps points in no interval.

    Column names must differ between the two sides.
    """
    binned = _binned(intervals, start, end)
    levels = binned.agg(F.array_sort(F.collect_set("__level"))).first()[0]  # 64 numbers at most
    place = _number(points, at)
    keys = F.array(*[F.struct(F.lit(n).alias("level"), F.shiftright(place, n).alias("bin")) for n in levels])
    probes = points.withColumn("__key", F.explode(keys)) if levels else points.limit(0).withColumn("__key", F.struct(F.lit(0).alias("level"), F.lit(0).alias("bin")))
    inside = (F.col(at) >= F.col(start)) & (F.col(at) <= F.col(end))
    same = (F.col("__key.level") == F.col("__level")) & (F.col("__key.bin") == F.col("__bin"))
    found = probes.join(binned, same & inside).select(*points.columns, *intervals.columns)
    if how == "inner":
        return found
    missed = points.join(found.select(F.col(at).alias("__held")).distinct(), F.col(at) == F.col("__held"), "left_anti")
    return found.unionByName(missed, allowMissingColumns=True)


def overlap_join(left: DataFrame, right: DataFrame, a: tuple[str, str], b: tuple[str, str]) -> DataFrame:
    """Pairs of intervals that share a point; ``a`` and ``b`` name the bounds of each side."""
    whole = lambda df, bounds: df.filter(F.col(bounds[0]) <= F.col(bounds[1]))
    left, right = whole(left, a), whole(right, b)
    # Of two intervals that overlap, one begins within the other.
    begins = range_join(left, right, a[0], *b)
    holds = range_join(right, left, b[0], *a).filter(F.col(b[0]) > F.col(a[0]))
    return begins.unionByName(holds)
