"""Personal data in texts: fixed formats, and further spans picked by boosted trees.

E-mail addresses, IP addresses, card and phone numbers in plain form are found by format and
check digits, and always reported.  Beside them, broad generators propose overlapping candidates:
runs of digits with any separators, and long words that mix letters and digits.  Boosted trees
score each from its shape (length, shares of character classes, changes between letters and
digits) and the look of its surroundings.

The trees learn from signs that they can't see.  A candidate is marked private if a naming word
stands in front (``token = "..."``, ``phone: ...``), if it begins like a known kind of key, or if
it keeps a fixed or national format.  No feature holds any of these signs, so what the trees learn
is how private values look, and they find them where no sign is given.  Unmarked candidates are
a mixture: some are private all the same.  Among candidates of one score, the share marked is
therefore set against the share that private ones have on average (never taken below ``MARKED``),
which gives the probability that one is private.  Each kind's threshold is the lowest score at
which ``PRECISION`` of what is taken, and half of what has just that score, is expected to be private.
All candidates are counted for it.

The trees learn from about ``EXAMPLES`` candidates of each kind and mark, drawn from all documents,
so that rare ones are among them.  Of overlapping candidates the best scored is kept; those that
lie within a fixed format, and numbers that overlap one, are not reported again.

Only DataFrame functions and Spark's own tree learner are used.  Places are code points, ends
exclusive.  Null and empty texts hold nothing; repeated rows and keys each give a row of their own.
Work grows in proportion to the text, also where one text holds very many numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.session import materialize, read_table, run_dir

EXAMPLES = 5000  # candidates of one kind and mark to learn from
PRECISION = 0.8
MARKED = 0.3  # least share of private values taken to carry a sign
BEFORE = 24  # characters of context in front of a candidate
BLOCK = 256  # matches placed in one go

#: Plain formats.  A match can only begin where a run of its characters does, or where the last match ended.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for a format to be worth searching.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Broad generators of candidates.
GENERATORS = {
    "number": r"[0-9](?:[ ().:/-]{0,2}[0-9]){6,}+",
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])(?=[0-9_+/=-]*+[A-Za-z])[A-Za-z0-9_+/=-]{12,}+",
}
#: Words that, right in front of a number, say that it belongs to a person.
CALLED = (
    r"(?:^|[^a-z])(?:phone|telephone|tel|mobile|cell|fax|ssn|social security|card|iban|passport|account)"
    r"(?: (?:number|no|nr|is))*[^a-z0-9]*$"
)
#: Names to which secrets are assigned, and beginnings of well-known kinds of keys.
ASSIGNED = r"(?:pass|passwd|password|pwd|token|key|secret|credentials?|auth)\s*[\"']?\s*[=:]\s*[\"']?$"
PREFIXES = r"^(?:AKIA|ghp_|sk-|xox|(?:[A-Za-z]+_)?(?:password|token|key|secret)=)"
#: National phone and identity numbers; a candidate begins with its first digit, so behind an opening bracket.
NATIONAL = (
    r"^(?:[2-9][0-9]{2}(?:\) ?|[ .-])[2-9][0-9]{2}[ .-][0-9]{4}"
    r"|(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})$"
)
FEATURES = [
    "size", "digits", "capitals", "small", "symbols", "spaces", "distinct", "turns", "groups", "secret",
    "joined", "quoted", "followed", "before_digits", "before_capitals", "before_symbols",
]
_SPAN = "array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places and surroundings.

    ``before`` reaches back to the start of the match before, ``after`` is one character.  Places are
    summed in blocks of matches, as appending to one long array would copy it each time.
    """
    found = F.regexp_extract_all(text, F.lit("(" + pattern + ")"), F.lit(1))
    gaps = F.split(text, pattern, -1)

    def describe(t: Column) -> Column:
        def one(value: Column, i: Column) -> Column:
            gap, last = F.get(t["gaps"], i), F.when(i > 0, F.get(t["found"], i - 1)).otherwise("")
            return F.struct(
                F.char_length(gap).cast("bigint").alias("gap"), F.char_length(value).cast("bigint").alias("size"), value.alias("value"),
                F.right(F.concat(F.right(last, F.lit(BEFORE)), F.right(gap, F.lit(BEFORE))), F.lit(BEFORE)).alias("before"),
                F.left(F.get(t["gaps"], i + 1), F.lit(1)).alias("after"),
            )
        return F.transform(t["found"], one)

    def place(begin: Column, block: Column) -> Column:
        def step(state: Column, m: Column) -> Column:
            start = state["at"] + m["gap"]
            end = start + m["size"]
            span = F.struct(start.alias("start"), end.alias("end"), m["value"].alias("value"), m["before"].alias("before"), m["after"].alias("after"))
            return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).cast(_SPAN).alias("out"))

        return F.aggregate(block, F.struct(begin.alias("at"), F.array().cast(_SPAN).alias("out")), step, lambda state: state["out"])

    def in_blocks(matches: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice(matches, i, BLOCK))
        return _let(blocks, placed)

    def placed(blocks: Column) -> Column:
        length = lambda block: F.aggregate(block, F.lit(0).cast("bigint"), lambda n, m: n + m["gap"] + m["size"])
        begins = F.aggregate(
            blocks, F.array(F.lit(0).cast("bigint")), lambda out, block: F.concat(out, F.array(F.element_at(out, -1) + length(block)))
        )
        return _let(begins, lambda at: F.flatten(F.transform(blocks, lambda block, i: place(F.get(at, i), block))))

    return _let(_let(F.struct(found.alias("found"), gaps.alias("gaps")), describe), in_blocks)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    size = F.char_length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.coalesce(F.regexp_replace(p, "^0+(?=.)", "").try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return size.between(14, 19) & F.call_function("luhn_check", _digits(value))
    return size.between(10, 15) if kind == "phone" else F.lit(True)


def plain_spans(text: Column) -> dict[str, Column]:
    """For each fixed format, the valid matches."""
    none = F.array().cast(_SPAN)
    return {
        kind: F.when(F.contains(text, F.lit(HINTS[kind])), F.filter(spans(text, p), lambda s: _valid(kind, s["value"]))).otherwise(none)
        for kind, p in FORMATS.items()
    }


def _marked(kind: str, s: Column) -> Column:
    """Whether a sign that the trees can't see says that a candidate is private."""
    value, before = s["value"], F.lower(s["before"])
    if kind == "secret":
        return before.rlike(ASSIGNED) | value.rlike(PREFIXES)
    return (
        before.rlike(CALLED) | value.rlike(NATIONAL)
        | (value.rlike(r"^[0-9]+(\.[0-9]+){3}$") & _valid("ip", value))
        | (value.rlike("^[0-9](?:[ -]?[0-9])++$") & _valid("card", value))
        | (before.endswith("+") & _valid("phone", value))
    )


def candidates(text: Column) -> Column:
    """Proposed spans with their features and whether a sign marks them."""

    def describe(kind: str):
        def one(s: Column) -> Column:
            value, before = s["value"], s["before"]
            size = F.char_length(value).cast("double")
            share = lambda keep: F.regexp_count(value, F.lit(keep)) / size
            near = lambda keep: F.regexp_count(before, F.lit(keep)).cast("double")
            flag = lambda c: c.cast("double")
            return F.struct(
                F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), value.alias("value"),
                F.coalesce(_marked(kind, s), F.lit(False)).alias("marked"),
                size.alias("size"), share("[0-9]").alias("digits"), share("[A-Z]").alias("capitals"), share("[a-z]").alias("small"),
                share("[^A-Za-z0-9 ]").alias("symbols"), share(" ").alias("spaces"),
                (F.size(F.array_distinct(F.split(value, ""))) / size).alias("distinct"),
                share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])").alias("turns"), F.regexp_count(value, F.lit("[0-9]+")).cast("double").alias("groups"),
                F.lit(float(kind == "secret")).alias("secret"), flag(before.rlike("[A-Za-z0-9_]$")).alias("joined"),
                flag(before.rlike("[\"'`]$")).alias("quoted"), flag(s["after"].rlike("[A-Za-z0-9_]")).alias("followed"),
                near("[0-9]").alias("before_digits"), near("[A-Z]").alias("before_capitals"), near("[^A-Za-z0-9\\s]").alias("before_symbols"),
            )
        return one

    return F.concat(*[F.transform(spans(text, p), describe(kind)) for kind, p in GENERATORS.items()])


def _tree(lines: list[str], fields: Column) -> Column:
    """A tree's printed rules as an expression over a candidate's features."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    words = line.rstrip(")").split()  # If (feature 3 <= 0.5)
    yes = _tree(lines, fields)
    lines.pop(0)  # Else
    return F.when(fields[FEATURES[int(words[2])]] <= float(words[4]), yes).otherwise(_tree(lines, fields))


def score(model: GBTClassificationModel | None, fields: Column) -> Column:
    """The model's probability that a candidate is private."""
    if model is None:
        return F.lit(0.0)
    margin = F.lit(0.0)
    for tree, weight in zip(model.trees, model.treeWeights):
        margin = margin + _tree(tree.toDebugString.strip().split("\n")[1:], fields) * weight
    return 1 / (1 + F.exp(-2 * margin))


def set_threshold(levels: list[tuple[float, int, int]]) -> float | None:
    """The lowest score worth taking, from ``(score, marked, all)`` counts of one kind's candidates.

    Private candidates are marked in a share of cases that their own scores tell: the mean share
    marked around marked candidates.  Dividing by it turns shares marked into shares private.
    """
    marked = sum(m for _, m, _ in levels)
    if not marked:
        return None
    usual = max(MARKED, sum(m * m / n for _, m, n in levels) / marked)
    private = total = 0.0
    threshold = None
    for score_, m, n in sorted(levels, reverse=True):
        here = min(n, m / usual)
        private, total = private + here, total + n
        if private / total >= PRECISION and here / n >= 0.5:
            threshold = score_
    return threshold


def learn(found: DataFrame) -> tuple[GBTClassificationModel | None, dict[str, float]]:
    """Trees and each kind's threshold from ``(row, found)``; no model unless some candidates are marked and some not."""
    rows = found.select("row", F.explode("found").alias("c"))
    examples = rows.select("row", "c.start", "c.kind", *["c." + f for f in FEATURES], F.col("c.marked").cast("double").alias("label"))
    groups = examples.groupBy("kind", "label").count().collect()
    if len({g.label for g in groups}) < 2:
        return None, {}
    every = F.lit(1)  # one in so many is drawn
    for g in groups:
        every = F.when((F.col("kind") == g.kind) & (F.col("label") == g.label), -(-g["count"] // EXAMPLES)).otherwise(every)
    drawn = materialize(examples.filter(F.pmod(F.xxhash64("row", "start", F.lit("example")), every) == 0)).coalesce(4)
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(drawn)
    model = GBTClassifier(maxIter=6, maxDepth=3, stepSize=0.3, seed=3).fit(ready)
    judged = examples.withColumn("score", F.round(score(model, F.struct(*FEATURES)), 3))
    levels = judged.groupBy("kind", "score").agg(F.sum("label").cast("long").alias("marked"), F.count(F.lit(1)).alias("n")).collect()
    thresholds = {kind: set_threshold([(x.score, x.marked, x.n) for x in levels if x.kind == kind]) for kind in GENERATORS}
    return model, {kind: value for kind, value in thresholds.items() if value is not None}


def _best(spans_: Column) -> Column:
    """Spans of one group in order of score, without those that a better one excludes; fixed formats (score 2) all stay."""

    def excludes(kept: Column, s: Column) -> Column:
        within = (kept["start"] <= s["start"]) & (s["end"] <= kept["end"])
        overlap = (kept["start"] < s["end"]) & (s["start"] < kept["end"])
        return overlap & ((kept["score"] < 2) | (s["kind"] == "number") | within)

    def step(kept: Column, s: Column) -> Column:
        return F.when((s["score"] < 2) & F.exists(kept, lambda k: excludes(k, s)), kept).otherwise(F.concat(kept, F.array(s)))

    return F.aggregate(F.slice(spans_, 2, F.size(spans_)), F.slice(spans_, 1, 1), step)


def _resolve(rows: DataFrame) -> DataFrame:
    """``(row, key, plain, more)`` of ``(row, key, plain, free)``, where ``free`` are the candidates taken."""
    fields = ("start", "nr", "kind", "end", "value")
    scored = lambda s, value: F.struct((-value).alias("order"), value.alias("score"), *[s[f].alias(f) for f in fields])
    listed = F.concat(F.transform("plain", lambda s: scored(s, F.lit(2.0))), F.transform("free", lambda s: scored(s, s["score"])))
    each = rows.select("row", "key", F.explode(listed).alias("s"))
    # Spans that overlap, directly or through others, form a group.
    order = Window.partitionBy("row").orderBy("s.start", "s.end", "s.nr")
    reach = F.max("s.end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = each.withColumn("new", F.coalesce(F.col("s.start") >= reach, F.lit(True)).cast("long"))
    groups = apart.withColumn("group", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    best = groups.groupBy("row", "group").agg(F.first("key").alias("key"), F.array_sort(F.collect_list("s")).alias("s"))
    kept = best.select("row", "key", F.explode(_best(F.col("s"))).alias("s"))
    span = F.struct(*[F.col("s." + f) for f in fields])
    return kept.groupBy("row").agg(
        F.first("key").alias("key"),
        F.array_sort(F.collect_list(F.when(F.col("s.score") == 2, span))).alias("plain"),
        F.array_sort(F.collect_list(F.when(F.col("s.score") < 2, span))).alias("more"),
    )


def find_private(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``plain`` and ``more``, arrays of spans ``(start, nr, kind, end, value)`` by place."""
    kinds = [*FORMATS, *GENERATORS]
    content = F.coalesce(F.col(text), F.lit(""))

    def named(found: Column, kind: str) -> Column:
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(kinds.index(kind)).alias("nr"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value")
        ))

    plain = F.array_sort(F.concat(*[named(found, kind) for kind, found in plain_spans(content).items()]))
    stored = run_dir(docs.sparkSession, "private")
    docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), plain.alias("plain"), candidates(content).alias("found")
    ).write.parquet(stored)
    rows = docs.sparkSession.read.parquet(stored)
    model, thresholds = learn(rows)
    needed = lambda c: F.when(c["kind"] == "number", thresholds.get("number", 2.0)).otherwise(thresholds.get("secret", 2.0))
    scored = F.transform("found", lambda c: F.struct(
        F.round(score(model, c), 3).alias("score"), needed(c).alias("needed"), c["start"].alias("start"), c["end"].alias("end"),
        F.when(c["kind"] == "number", kinds.index("number")).otherwise(kinds.index("secret")).alias("nr"), c["kind"].alias("kind"), c["value"].alias("value"),
    ))
    taken = rows.select("row", "key", "plain", F.filter(scored, lambda c: c["score"] >= c["needed"]).alias("free"))
    # Only documents with something to add are dealt anew.
    rest = taken.filter(F.size("free") == 0).select("key", "plain", F.slice("plain", 1, 0).alias("more"))
    return rest.unionByName(_resolve(taken.filter(F.size("free") > 0)).drop("row")).withColumnRenamed("key", key)


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of ``documents``."""
    found = find_private(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias("n_" + kind)
    return found.select(
        "doc_id", *[count(kind) for kind in FORMATS],
        F.sha2(_listed(F.col("plain")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("plain", "more"))).alias("spans"),
    )
