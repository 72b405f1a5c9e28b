"""License notices in documents, found by diagonal voting.

Every rolling ``GRAM``-word hash of every document is joined to the places where the notice
templates have it, and votes for a diagonal: its place in the document less its place in the template.
A notice that stands in a text puts its votes on one diagonal, or on neighbouring ones where words were
added or left out; neighbours are merged.

Each merged group is then verified word by word.  Only hits whose words are equal count.  They must
cover ``COVERAGE`` of the template's words, each counted once, and all of its telling words: those that
set a license or a version apart from others.  So another version of a license is not taken for it.

Beside that, fixed phrases are counted wherever their words stand in a row.  Words are runs of
ASCII letters, digits and characters beyond ASCII, with ASCII case folded.

Only DataFrame functions are used; the templates are a short list, which is broadcast.  Null and
empty texts have no words.  Rows that share a key share their votes.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.session import read_table

GRAM = 3
COVERAGE = 0.6
DRIFT = 2  # places by which neighbouring diagonals may differ
APART = r"\x00-\x2F\x3A-\x60\x7B-\x7F"  # characters between words, once ASCII case is folded
WORD = "[^" + APART + "]+"

#: Phrases that name a license, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Common notices, short and in full, with the license each stands for.  Telling words stand between asterisks.
TEMPLATES = [
    ("apache-2.0", "Licensed under the *Apache* License, *Version 2.0*"),
    ("apache-2.0", """Licensed under the *Apache* License, *Version 2.0* (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required
by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions
and limitations under the License."""),
    ("mit", "Released under the *MIT License*"),
    ("mit", "Licensed under the *MIT License*"),
    ("mit", """*Permission is hereby granted, free of charge, to any person obtaining a copy of this software* and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included
in all copies or substantial portions of the Software."""),
    ("gpl-3.0", "This work is licensed under the GNU *General Public License, version 3*"),
    ("gpl-2.0", "This work is licensed under the GNU *General Public License, version 2*"),
    ("gpl-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the *GNU General Public
License* as published by the Free Software Foundation, either *version 3* of the License, or (at your option) any later version. This
program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."""),
    ("gpl-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the *GNU General Public
License* as published by the Free Software Foundation; either *version 2* of the License, or (at your option) any later version. This
program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."""),
    ("cc-by-nc-4.0", "Licensed under *CC BY-NC 4.0*"),
    ("cc-by-4.0", "Licensed under *CC BY 4.0*"),
    ("cc-by-4.0", "This work is licensed under a *Creative Commons Attribution 4.0* International License"),
    ("cc-by-nc-4.0", "This work is licensed under a *Creative Commons Attribution-NonCommercial 4.0* International License"),
    ("bsd", """*Redistribution and use in source and binary forms, with or without modification, are permitted* provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""),
    ("mpl-2.0", """This Source Code Form is subject to the terms of the *Mozilla Public License, v. 2.0*. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("reserved", "*All rights reserved. No part of this publication may be reproduced*"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text; none for null.

    Splitting between words takes a fraction of the time of ``regexp_extract_all``.
    """
    found = F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), "[" + APART + "]+"), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def _next(words: Column, at: Column, step: int) -> Column:
    return F.get(words, at + F.lit(step))


def grams_of(words: Column) -> Column:
    """The words of the gram that begins at each place, as long as it is whole."""
    whole = F.greatest(F.size(words) - (GRAM - 1), F.lit(0))
    return F.arrays_zip(*[F.slice(words, F.lit(k + 1), whole) for k in range(GRAM)])


def _telling(notice: str) -> list[int]:
    """The places of the words between asterisks."""
    told = [(len(re.findall(WORD, part)), i % 2) for i, part in enumerate(notice.lower().split("*"))]
    return [i for i, tells in enumerate(t for n, t in told for _ in range(n)) if tells]


def phrase_places(words: Column, phrase: str) -> Column:
    """The word places where ``phrase`` stands; only texts that hold it are searched word by word."""
    parts = phrase.split(" ")
    rest = lambda i: [_next(words, i, k) == p for k, p in enumerate(parts) if k]
    at = F.transform(words, lambda w, i: F.when(reduce(lambda a, b: a & b, rest(i), w == parts[0]), i))
    maybe = reduce(lambda a, b: a & b, [F.array_contains(words, p) for p in parts])
    return F.when(maybe, F.array_compact(at)).otherwise(F.array().cast("array<int>"))


def find_notices(docs: DataFrame, templates: list[tuple[str, str]], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Notices as ``(key, label, start, end, coverage)`` in word places, end exclusive."""
    rows = [(i, label, notice, _telling(notice)) for i, (label, notice) in enumerate(templates)]
    known = (
        docs.sparkSession.createDataFrame(rows, "template int, label string, notice string, telling array<int>")
        .withColumn("words", words_of(F.col("notice")))
        .select("template", "label", "telling", F.size("words").alias("size"), F.posexplode(grams_of(F.col("words"))).alias("at", "gram"))
        .withColumn("hash", F.xxhash64("gram"))
    )
    grams = (
        docs.select(F.col(key).alias("key"), words_of(F.col(text)).alias("words"))
        .select("key", F.posexplode(grams_of(F.col("words"))).alias("place", "gram"))
        .withColumn("hash", F.xxhash64("gram"))
    )
    votes = grams.join(F.broadcast(known), ["hash", "gram"])
    # A diagonal has at most as many votes as its template has words.
    diagonals = votes.groupBy("key", "template", "label", "telling", "size", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("hits"), F.min("place").alias("start"), (F.max("place") + GRAM).alias("end")
    )
    order = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT, F.lit(True)).cast("int")
    merged = diagonals.withColumn("apart", apart).withColumn("group", F.sum("apart").over(order))
    covered = F.array_distinct(F.flatten(F.transform(F.flatten(F.collect_set("hits")), lambda i: F.sequence(i, i + (GRAM - 1)))))
    return (
        merged.groupBy("key", "template", "label", "telling", "size", "group")
        .agg(covered.alias("covered"), F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("coverage", F.size("covered") / F.col("size"))
        .filter((F.size(F.array_except("telling", "covered")) == 0) & (F.col("coverage") >= COVERAGE))
        .filter(F.col("end") - F.col("start") <= F.col("size") * 2 + GRAM)
        .select("key", "label", "start", "end", "coverage")
    )


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Phrase places and notices of every document."""
    words = docs.select(F.col(key).alias("key"), words_of(F.col(text)).alias("words"))
    found = words.select(
        "key", F.size("words").cast("long").alias("n_words"),
        *[phrase_places(F.col("words"), p).alias(label) for p, label in PHRASES.items()],
    )
    labels = list(PHRASES.values())
    places = F.concat(*[F.col("`{}`".format(x)) for x in labels])
    named = F.array_compact(F.array(*[F.when(F.size("`{}`".format(x)) > 0, F.lit(x)) for x in labels]))
    base = found.select(
        "key", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"), F.array_sort(named).alias("named"),
    )
    notices = find_notices(docs, TEMPLATES, key, text).groupBy(F.col("key").alias("noticed")).agg(
        F.collect_set("label").alias("more"), F.max("coverage").alias("coverage")
    )
    none = F.array().cast("array<string>")
    return base.join(notices, F.col("key").eqNullSafe(F.col("noticed")), "left").select(
        F.col("key").alias(key), "n_words", "n_base", "first_word", "last_word",
        F.concat_ws(",", "named").alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union("named", F.coalesce("more", none)))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("coverage", F.lit(0.0))).alias("score"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document of ``documents``."""
    return scan_licenses(read_table(spark, folder, "documents"))
