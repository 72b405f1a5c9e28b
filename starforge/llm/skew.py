"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPREAD = 16


def join_facts(rows: DataFrame, facts: DataFrame, key: str, part: Column, how: str = "inner", spread: int = SPREAD) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row for a key.

    The rows of a key are dealt by ``part`` to ``spread`` partitions, each with a copy of the key's facts.
    Keep keys with a single row out of ``facts`` where the result allows it, as each of its rows is copied.
    """
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(part), F.lit(spread)).cast("int"))
    copies = facts.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return dealt.join(copies, [key, "__part"], how).drop("__part")
