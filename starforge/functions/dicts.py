"""Python-literal dict text such as ``{'lot': True, u'street': None}``.

Source exports store some attributes as the printed form of a Python dict.
These Column expressions turn that text into key/value entries without a
Python UDF: strip the braces, split at commas, split each entry at its
first colon, and clean keys and values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions._cols import col_of
from starforge.functions.text import strip_punctuation

_IS_DICT = r"^\s*\{.*\}\s*$"


def dict_entries(s) -> Column:
    """``array<struct<key, value>>`` of a dict text; NULL or non-dict text gives ``[]``.

    Keys are lower-cased with a leading ``u`` prefix and quotes removed;
    values lose their quotes and surrounding spaces.  A key written twice
    keeps its last occurrence.
    """
    s = col_of(s)
    inner = F.regexp_replace(F.regexp_replace(s, r"^\s*\{", ""), r"\}\s*$", "")
    parts = F.filter(F.split(inner, ","), lambda e: F.instr(e, ":") > 0)
    entries = F.transform(
        parts,
        lambda e: F.struct(
            F.lower(
                F.translate(
                    F.regexp_replace(F.trim(F.substring_index(e, ":", 1)), r"^u(['\"])", "$1"),
                    "'\"",
                    "",
                )
            ).alias("key"),
            F.trim(F.translate(_after_colon(e), "'\"", "")).alias("value"),
        ),
    )
    last_only = F.filter(
        entries,
        lambda x, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(0))),
            lambda y: y["key"] == x["key"],
        ),
    )
    empty = F.array().cast("array<struct<key:string,value:string>>")
    return F.when(s.rlike(_IS_DICT), last_only).otherwise(empty)


def _after_colon(e: Column) -> Column:
    return F.substring(e, F.instr(e, ":") + 1, F.length(e))


def dict_value(s, key: str) -> Column:
    """The cleaned value of ``key`` in a dict text (read by key, not position), or NULL."""
    hits = F.filter(dict_entries(s), lambda x: x["key"] == key)
    return F.get(hits, 0)["value"]


def canonical_dict_string(s) -> Column:
    """Delete spaces, single quotes and braces, split at commas, sort and rejoin.

    NULL becomes the empty string.
    """
    cleaned = F.regexp_replace(col_of(s), r"[ '{}]", "")
    return F.concat_ws(",", F.array_sort(F.split(cleaned, ",")))


def dict_value_at(canonical, key: str, index: int) -> Column:
    """The entry at ``index`` of a canonical dict string with ``key`` deleted.

    Reads by position, so a missing key shifts the entries after it;
    prefer ``dict_value``.  Out-of-range positions give NULL.
    """
    entry = F.get(F.split(col_of(canonical), ","), index)
    return F.trim(strip_punctuation(F.replace(entry, F.lit(key), F.lit(""))))
