"""Reshaping: struct flattening, role unpivots, date expansion and list bridges."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def flatten_struct(
    df: DataFrame,
    column: str,
    fields: Sequence[str],
    clean: Callable[[Column], Column] | None = None,
    prefix: str = "",
) -> list[Column]:
    """Columns lifting ``fields`` of the struct ``column``, each through ``clean``.

    A NULL struct gives NULL fields.  Use the result in one ``select`` so
    Parquet reads only the nested fields that are needed.
    """
    out = []
    for f in fields:
        c = F.col(column).getField(f)
        out.append((clean(c) if clean else c).alias(prefix + f))
    return out


def unpivot_roles(
    df: DataFrame,
    ids: Sequence[str],
    roles: Mapping[str, Mapping[str, Column]],
    role_col: str = "role",
) -> DataFrame:
    """One output row per input row and role.

    ``roles`` maps a role label to ``{output column: expression}``; every
    role must produce the same output columns.  Built with
    ``inline(array(struct, ...))`` so rows are multiplied inside one stage.
    """
    structs = []
    for label, cols in roles.items():
        structs.append(
            F.struct(F.lit(label).alias(role_col), *[e.alias(n) for n, e in cols.items()])
        )
    return df.select(*ids, F.inline(F.array(*structs)))


def expand_date_range(
    df: DataFrame,
    start: str,
    end: str,
    seq: str = "seq",
    day: str = "day",
    literal: bool = False,
) -> DataFrame:
    """One row per day from ``start`` through ``end``, both included.

    ``seq`` counts from 0 and ``day = start + seq days`` keeps the type of
    ``start`` (a timestamp stays a timestamp).  A NULL end, or one on or
    before the start, keeps the single row ``seq = 0``.  With ``literal``
    the span is halved the way a recursion that advances the start date
    while testing it against the end would stop: ``ceil(n / 2)``.
    """
    span = F.datediff(F.to_date(F.col(end)), F.to_date(F.col(start)))
    span = F.greatest(F.coalesce(span, F.lit(0)), F.lit(0))
    if literal:
        span = F.ceil(span / 2).cast("int")
    out = df.withColumn(seq, F.explode(F.sequence(F.lit(0), span.cast("int"))))
    return out.withColumn(day, F.expr("timestampadd(DAY, `{}`, `{}`)".format(seq, start)))


def date_spine(spark: SparkSession, start: _dt.date, end: Column | _dt.date, name: str = "day") -> DataFrame:
    """Every date from ``start`` through ``end`` as a one-column table."""
    s = F.lit(start)
    e = end if isinstance(end, Column) else F.lit(end)
    return spark.range(1).select(F.explode(F.sequence(s, e)).alias(name))


def split_list(column, sep: str = ",", drop: Sequence[str] = ()) -> Column:
    """Split a delimited list, trim each part, drop empty parts and placeholders."""
    parts = F.transform(F.split(F.col(column) if isinstance(column, str) else column, sep), lambda x: F.trim(x))
    keep = parts
    banned = [""] + list(drop)
    return F.filter(keep, lambda x: ~x.isin(*banned))


def explode_bridge(
    df: DataFrame, key: str, column: str, out: str, sep: str = ",", drop: Sequence[str] = ("None",)
) -> DataFrame:
    """Distinct ``(key, item)`` pairs from a delimited list column; NULL gives none."""
    return (
        df.select(F.col(key), F.explode(split_list(column, sep, drop)).alias(out))
        .distinct()
    )
