"""Later loads of the match warehouse: a fact that changes by what changed, and a growing history.

``reload_fact`` compares a whole new load with the stored fact by content.  Rows that are in both stay
where they are, with their ids; only seasons that gained or lost rows are written again.

``append_load`` adds one landed load to a history table that keeps rows as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import global_row_number
from starforge.operators.merge import merge_by_content
from starforge.plans.matches import READABLE_FACT_COLUMNS
from starforge.sources.store import TableStore

FACT, HISTORY = "match_fact_rows", "match_history"


def reload_fact(store: TableStore, rows: DataFrame) -> DataFrame:
    """Make the stored fact equal to ``rows`` and return what happened to each row.

    The result has a ``fact_id``, an ``action`` (``kept``, ``inserted`` or ``deleted``) and the
    readable fact columns.  Ids of deleted rows are never issued again.
    """
    rows = rows.select(*READABLE_FACT_COLUMNS)
    if not store.exists(FACT):
        numbered = global_row_number(rows, READABLE_FACT_COLUMNS, name="fact_id").select("fact_id", *rows.columns)
        stored = store.write(FACT, numbered, {"high_water": numbered.count()}, keys=["season"])
        return stored.select("fact_id", F.lit("inserted").alias("action"), *rows.columns)
    high_water = store.meta(FACT)["high_water"]
    report = store.write(FACT + "_changes", merge_by_content(store.read(FACT), rows, rows.columns, "fact_id", high_water))
    issued = report.filter("action = 'inserted'").count()

    def changed(stored: DataFrame, changes: DataFrame) -> DataFrame:
        gone = changes.filter("action = 'deleted'").select("fact_id")
        return stored.join(gone, "fact_id", "left_anti").unionByName(changes.filter("action = 'inserted'").drop("action"))

    store.merge(FACT, report.filter("action <> 'kept'"), changed, {"high_water": high_water + issued})
    return report


def append_load(store: TableStore, rows: DataFrame, name: str) -> DataFrame:
    """Append a load to the history, once: a load whose ``name`` is stored already changes nothing.

    Rows get the load's number ``load_no``, in order of arrival.  Columns that the history lacks are
    added to it, and rows stored before show NULL there.
    """
    loads = store.meta(HISTORY).get("loads", [])
    if name in loads:
        return store.read(HISTORY)
    numbered = rows.select(F.lit(len(loads) + 1).alias("load_no"), *rows.columns)
    return store.append(HISTORY, numbered, {"loads": [*loads, name]})
