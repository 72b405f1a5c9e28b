"""Similarity join on the positional fuzzy score, from an index of characters and lengths.

A pair can only reach a threshold if most characters of the left text occur in the right one.  So of
any few positions of the left text, one more than may stay without a partner, at least one has its
character in the right text.  Each left text is looked up by the characters of such positions, the
rarest ones, and by the lengths that a partner may have, in steps of a quarter.  What the index offers is dropped again if
too few characters are shared; only the rest is scored.  Pruning is exact: no passing pair is lost.

Three cases go by keys of their own, as no character need be shared: equal texts, right texts holding
``_`` (which the score pads left texts with), and left texts that are mostly spaces.

Only distinct texts are compared, and pairs are joined back to the callers' rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.fuzzy import MAX_SCORED_CHARS, fuzzy_score

# Common letters last; characters that are not listed count as rare.  The order only affects speed.
_BY_RARITY = "zqxjkvbpygfwmucldrhsnioate"
# Keys that no letter and length have.
_EQUAL, _PAD, _ANY = "equal ", "padded", "any"


def _cut(text: str) -> Column:
    return F.lower(F.substring(F.col(text), 1, MAX_SCORED_CHARS))


def _length(text: str) -> Column:
    return F.char_length(F.substring(F.col(text), 1, MAX_SCORED_CHARS))


def _characters(text: Column) -> Column:
    places = F.filter(F.sequence(F.lit(0), F.char_length(text)), lambda i: i > 0)
    return F.transform(places, lambda i: F.substring(text, i, F.lit(1)))


def _step(length: Column) -> Column:
    return F.floor(F.log(F.greatest(length, F.lit(1)).cast("double")) / math.log(1.25)).cast("int")


def _equal_key(text: str) -> Column:
    return F.concat(F.lit(_EQUAL), F.lower(F.rtrim(F.col(text))))


def _letter_key(letter: Column, step: Column) -> Column:
    return F.concat(letter, step.cast("string"))


def _left_keys(text: str, least: float) -> Column:
    """The keys under which partners of a left text are found; ``least`` is the share of the score to reach."""
    low = _cut(text)
    length = F.greatest(_length(text), F.char_length(low))  # a few letters grow longer in lower case
    longest = F.least(F.floor(length / least).cast("int"), F.lit(MAX_SCORED_CHARS))
    letters = F.filter(_characters(low), lambda c: c != " ")
    # One more than may lack a partner, and what lower case has pushed out of the compared places.
    needed = (F.floor(longest * (1 - least)) + 1 + length - _length(text)).cast("int")
    ranked = F.array_sort(F.transform(letters, lambda c: F.struct(F.position(c, F.lit(_BY_RARITY)).alias("rank"), c.alias("sign"))))
    rare = F.array_distinct(F.slice(ranked, F.lit(1), needed)["sign"])
    # Behind the end of a shorter partner, each further letter costs one place more.
    shortest = F.greatest(F.floor(F.size(letters) - length * math.sqrt(2 * (1 - least))) - 1, F.lit(0))
    steps = F.sequence(_step(shortest), _step(longest))
    signs = F.flatten(F.transform(rare, lambda c: F.transform(steps, lambda n: _letter_key(c, n))))
    return F.concat(F.array(_equal_key(text), F.lit(_PAD)), F.when(F.size(letters) < needed, F.array(F.lit(_ANY))).otherwise(signs))


def _right_keys(text: str) -> Column:
    low = _cut(text)
    signs = F.transform(F.array_distinct(_characters(low)), lambda c: _letter_key(c, _step(_length(text))))
    padded = F.when(F.contains(low, F.lit("_")), F.lit(_PAD))
    return F.array_compact(F.concat(F.array(_equal_key(text), F.lit(_ANY), padded), signs))


def candidate_pairs(left: DataFrame, right: DataFrame, a: str, b: str, threshold: float) -> DataFrame:
    """Pairs of distinct texts ``(a, b)`` that may score ``threshold`` or more, each once."""
    least = (threshold - 0.005) / 100  # scores are rounded to two places
    texts = lambda rows, c: rows.select(c).distinct().filter(F.col(c).isNotNull())
    lt = texts(left, a).select(a, F.explode(_left_keys(a, least)).alias("__key"))
    rt = texts(right, b).select(b, F.explode(_right_keys(b)).alias("__key"))
    lacking = F.char_length(F.call_function("translate", _cut(a), F.concat(_cut(b), F.lit(" ")), F.lit("")))
    enough = (F.char_length(_cut(a)) - lacking) >= F.greatest(_length(a), _length(b)) * least
    special = (F.col("__key") == _PAD) | (F.col("__key") == _ANY) | F.col("__key").startswith(_EQUAL)
    return lt.join(rt, "__key").filter(special | enough).select(a, b).distinct()


def fuzzy_pairs(
    left: DataFrame, right: DataFrame, a: str, b: str, threshold: float, inclusive: bool = False, score: str = "score"
) -> DataFrame:
    """All pairs of ``left`` and ``right`` rows whose texts score above ``threshold``.

    ``score(a, b) > threshold`` (``>=`` when ``inclusive``).  ``threshold`` lies above 0.  Both sides may
    carry other columns; rows sharing a text share its score.
    """
    scored = candidate_pairs(left, right, a, b, threshold).withColumn(score, fuzzy_score(a, b))
    keep = F.col(score) >= threshold if inclusive else F.col(score) > threshold
    return left.join(scored.filter(keep), a).join(right, b)
