"""String functions as Spark Column expressions.

Every function here builds a JVM-side expression, so it stays inside
whole-stage code generation and never round-trips rows through Python.
The rules follow the text handling of a typical SQL Server warehouse load:
``LEN`` ignores trailing spaces, string ``+`` yields NULL when any part is
NULL, and names are split at their last space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions._cols import col_of


def string_slices(s, start: int, length: int) -> Column:
    """``SUBSTRING(s, start, length)`` with 1-based ``start``.

    Spark's ``substring`` treats a start of 0 like 1; the SQL Server form
    counts the characters before position 1 against ``length``.  We apply
    that rule so callers can pass the same arguments they used there.
    """
    s = col_of(s)
    if start >= 1:
        return F.substring(s, start, length)
    kept = max(length + start - 1, 0)
    return F.substring(s, 1, kept)


def left(s, n: int) -> Column:
    """The first ``n`` characters."""
    return F.substring(col_of(s), 1, n)


def right(s, n: int) -> Column:
    """The last ``n`` characters."""
    s = col_of(s)
    return F.when(F.length(s) <= n, s).otherwise(F.substring(s, -n, n))


def stuff(s, start: int, length: int, insert: str) -> Column:
    """``STUFF``: replace ``length`` characters from ``start`` by ``insert``."""
    return F.overlay(col_of(s), F.lit(insert), F.lit(start), F.lit(length))


def visible_length(s) -> Column:
    """``LEN``: the character count, ignoring trailing spaces."""
    return F.length(F.rtrim(col_of(s)))


def stored_length(s) -> Column:
    """``DATALENGTH`` for single-byte text: trailing spaces count."""
    return F.length(col_of(s))


def pad_right(s, n, char: str = "_") -> Column:
    """Pad ``s`` on the right with ``char`` up to ``n`` characters (never cut)."""
    s = col_of(s)
    n = col_of(n) if not isinstance(n, int) else F.lit(n)
    return F.when(F.length(s) >= n, s).otherwise(F.rpad(s, n, char))


def concat_strict(*parts) -> Column:
    """String ``+``: NULL when any part is NULL (Spark's ``concat`` already is)."""
    return F.concat(*[col_of(p) for p in parts])


def remove_literal(s, text: str) -> Column:
    """Delete every occurrence of ``text``."""
    return F.replace(col_of(s), F.lit(text), F.lit(""))


def last_token(s) -> Column:
    """Text after the last space; the empty string for a single word.

    The caller decides whether to trim first: a trailing space makes the
    last token empty.
    """
    s = col_of(s)
    return F.when(F.instr(s, " ") == 0, F.lit("")).otherwise(
        F.substring_index(s, " ", -1)
    )


def strip_last_token(s) -> Column:
    """Remove every occurrence of the last word, keeping what precedes it.

    ``Stoke City`` becomes ``Stoke `` (the trailing space stays); a single
    word is returned whole because its last token is empty.
    """
    s = col_of(s)
    tok = last_token(s)
    return F.when(tok == "", s).otherwise(F.replace(s, tok, F.lit("")))


def split_person_name(s) -> Column:
    """Split a trimmed full name at its last space into given names and surname.

    Returns a struct ``(name, surname)``; a single word gives
    ``(word, '')``.
    """
    s = F.trim(col_of(s))
    has_space = F.instr(s, " ") > 0
    surname = F.when(has_space, F.substring_index(s, " ", -1)).otherwise(F.lit(""))
    given = F.when(has_space, F.regexp_replace(s, r" [^ ]*$", "")).otherwise(s)
    return F.struct(given.alias("name"), surname.alias("surname"))


def initial_key(name, surname, sep: str = " ") -> Column:
    """First letter of ``name`` followed by ``sep`` and ``surname``."""
    return F.concat(F.substring(col_of(name), 1, 1), F.lit(sep), col_of(surname))


# Characters deleted by strip_punctuation: braces, parentheses, quotes and
# the marks _ : ; , . ! ? -
PUNCTUATION = "{}()'\"_:;,.!?-"


def strip_punctuation(s) -> Column:
    """Delete braces, parentheses, quotes and ``_:;,.!?-``."""
    return F.translate(col_of(s), PUNCTUATION, "")


def clean_repr(s) -> Column:
    """Clean a Python-literal attribute value such as ``u'full_bar'``.

    A ``u`` prefix is removed only where it opens a quoted word, then all
    single quotes go and the text is title-cased: ``u'full_bar'`` gives
    ``Full_bar`` and ``'menu'`` gives ``Menu``.
    """
    s = col_of(s)
    no_prefix = F.regexp_replace(s, r"(^|[^A-Za-z0-9_])u'", "$1'")
    return F.initcap(F.regexp_replace(no_prefix, "'", ""))


def blank_to_null(s) -> Column:
    """Empty or all-space text becomes NULL; other text is unchanged."""
    s = col_of(s)
    return F.when(F.trim(s) != "", s)


def equal_ignoring_case_and_trailing_spaces(a, b) -> Column:
    """Text equality under a case-insensitive, trailing-space-blind collation."""
    return F.lower(F.rtrim(col_of(a))) == F.lower(F.rtrim(col_of(b)))
