"""Positional character similarity between two strings, from 0 to 100.

The score is *not* an edit distance and is asymmetric:

1. NULL on either side scores 0; texts equal ignoring case and trailing
   spaces score 100.
2. Both texts are lower-cased and cut to 200 characters.  ``L`` is the
   longer length, trailing spaces included.  ``a`` is padded with ``_`` and
   ``b`` with spaces to ``L``.
3. Position ``i`` of ``a`` earns ``L - min |i - j|`` over the positions ``j``
   where ``b`` holds the same character, or nothing when there is none.
4. The score is ``100 * total / L^2`` rounded half up to two places.  A total
   of 0 gives NULL, meaning "no match at all".

The expression is built from Spark SQL built-ins and a single
``aggregate`` over the positions.  The nearest equal character is found
with ``locate`` to the right of ``i`` and on the reversed prefix to its
left, so each position costs two native string searches instead of a
loop over ``b``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions._cols import col_of

# Inputs longer than this are cut before scoring.
MAX_SCORED_CHARS = 200

_SCORE_BODY = """
CASE
  WHEN {a} IS NULL OR {b} IS NULL THEN CAST(0 AS DOUBLE)
  WHEN lower(rtrim({a})) = lower(rtrim({b})) THEN CAST(100 AS DOUBLE)
  ELSE transform(
    array(named_struct(
      'n', greatest(char_length(substring({a}, 1, {cut})), char_length(substring({b}, 1, {cut}))),
      'x', lower(substring({a}, 1, {cut})),
      'y', lower(substring({b}, 1, {cut}))
    )),
    p -> transform(
      array(named_struct(
        'n', p.n,
        'x', rpad(p.x, p.n, '_'),
        'y', rpad(p.y, p.n, ' ')
      )),
      q -> aggregate(
        sequence(0, q.n - 1),
        CAST(0 AS BIGINT),
        (acc, i) -> acc + coalesce(
          q.n - least(
            CASE WHEN locate(substring(q.x, i + 1, 1), q.y, i + 1) > 0
                 THEN locate(substring(q.x, i + 1, 1), q.y, i + 1) - 1 - i END,
            CASE WHEN locate(substring(q.x, i + 1, 1), reverse(substring(q.y, 1, i + 1))) > 0
                 THEN locate(substring(q.x, i + 1, 1), reverse(substring(q.y, 1, i + 1))) - 1 END
          ),
          0
        ),
        total -> CASE WHEN total = 0 THEN CAST(NULL AS DOUBLE)
                      ELSE CAST(floor((20000 * total + q.n * q.n) / (2 * q.n * q.n)) AS DOUBLE) / 100
                 END
      )
    )[0]
  )[0]
END
"""


def fuzzy_score_sql(a: str, b: str, cut: int = MAX_SCORED_CHARS) -> str:
    """The score as Spark SQL text over two SQL expressions ``a`` and ``b``."""
    return _SCORE_BODY.format(a="(" + a + ")", b="(" + b + ")", cut=cut)


def fuzzy_score(a: str, b: str) -> Column:
    """Column holding the positional similarity of ``a`` to ``b`` (0-100 or NULL).

    ``a`` and ``b`` are column names or Spark SQL expressions.  Project
    computed inputs into columns first: each argument appears several times
    inside the generated expression.
    """
    return F.expr(fuzzy_score_sql(_sql_ref(a), _sql_ref(b)))


def _sql_ref(name: str) -> str:
    if name.replace("_", "").isalnum():
        return "`" + name + "`"
    return name


def register_fuzzy_functions(spark, name: str = "fuzzy_score") -> None:
    """Register the score as a SQL function and its one-row table form.

    ``fuzzy_score(a, b)`` returns the score; ``fuzzy_match(a, b)`` is a table
    function giving one row ``(score)`` when any character matches and no row
    otherwise, for use with ``LATERAL`` in SQL.
    """
    body = fuzzy_score_sql("a", "b")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION {n}(a STRING, b STRING) "
        "RETURNS DOUBLE RETURN {body}".format(n=name, body=body)
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fuzzy_match(a STRING, b STRING) "
        "RETURNS TABLE (score DOUBLE) RETURN "
        "SELECT s FROM (SELECT {n}(a, b) AS s) WHERE s IS NOT NULL".format(n=name)
    )


def fuzzy_match_lateral(rows: DataFrame, a: str, b: str, score: str = "score") -> DataFrame:
    """``rows`` with the score of their columns ``a`` and ``b``, less rows where no character matches."""
    spark = rows.sparkSession
    register_fuzzy_functions(spark)
    matched = "SELECT r.*, m.score AS `{}` FROM {{rows}} r, LATERAL fuzzy_match(r.`{}`, r.`{}`) m"
    return spark.sql(matched.format(score, a, b), rows=rows)
