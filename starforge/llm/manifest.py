"""A Merkle manifest of a dataset: one hash for all rows, and for each row the proof that it belongs.

Every row is a leaf: the SHA-256 of its columns.  The leaves of a group (say, a language) stand in
key order.  Every ``FAN`` nodes in a row become one parent, the last ones also when they are fewer,
until one node is left, the group's subroot.  Subroots, in order of their groups, become the root in
the same way.  Digests are lowercase hex text, and a parent hashes its children's text joined.

Leaves are dealt into aligned blocks of ``BLOCK``.  A block holds each of its levels as one string
of fixed-width digests: substrings of it hash to the level above, and what flanks a node within its
substring are its siblings.  The top nodes of the blocks are the leaves of a next round, ``BLOCK``
times smaller, so that no task ever holds a group.  Going back down, blocks take the siblings above
them from their parents, and only then hand them out to single rows.

A null column is hashed as ``-``, which no value is.  The null group comes first, as do null keys; rows
that share a key are ordered by their hash.  An empty table has an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import materialize, run_dir

FAN = 8
LEVELS = 3  # levels within one block
BLOCK = FAN**LEVELS
HEX = 64  # characters of a digest


def record_hash(*columns: Column) -> Column:
    """One digest of several values; lengths in front keep values apart."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return _digest(F.concat(*parts))


def siblings_hash(siblings: Column) -> Column:
    """One digest of all of a row's siblings, from its own level up to the root, left to right."""
    return _digest(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""))


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to with these siblings."""
    return F.aggregate(siblings, leaf, lambda node, s: _digest(F.concat(s["left"], node, s["right"])))


def build_manifest(docs: DataFrame, columns: list[str], group: str = "lang", key: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """``(row, leaf, subroot, root, siblings)`` for each row of ``docs``.

    ``row`` holds the columns named by ``keep`` (by default the key), ``siblings`` the nodes on the
    ``left`` and on the ``right`` at each level.  Files of the rounds are kept in the shared folder.
    """
    folder = run_dir(docs.sparkSession, "manifest")
    # A group's name with a sign in front, so that null, which has none, comes first.
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _stored(docs.select(
        named.alias("group"), F.col(key).alias("key"), record_hash(*map(F.col, columns)).alias("hash"), F.struct(*(keep or [key])).alias("row")
    ), folder + "/leaves")
    groups = _grow(_placed(leaves, ["key", "hash"]), folder + "/groups")
    subroots = groups[-1].select(F.lit("").alias("group"), F.struct("group").alias("row"), F.col("top").alias("hash"), F.col("group").alias("key"))
    tree = _grow(_placed(subroots, ["key"]), folder + "/root")
    none = F.array().cast("array<struct<left:string,right:string>>")
    root = _hand_down(tree, tree[-1].select("group", none.alias("above"), F.struct(F.col("top").alias("root")).alias("ends")))
    tops = root.select("row.group", F.col("siblings").alias("above"), F.struct(F.col("leaf").alias("subroot"), "ends.root").alias("ends"))
    return _hand_down(groups, tops).select("row", "leaf", "ends.subroot", "ends.root", "siblings")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Nodes with their place ``at`` in their group, from 0, and the group's ``size``."""
    # Sorted across the cluster; a row's number in its partition is in the low bits of the identifier.
    ordered = materialize(nodes.orderBy("group", *order).withColumn("id", F.monotonically_increasing_id()))
    rows = ordered.withColumn("part", F.shiftright("id", 33))
    runs = rows.groupBy("part", "group").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    # One row per partition, and one more per group that begins inside one.
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("part", "group", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("size"))
    return rows.join(runs, ["part", "group"]).select("group", (F.col("id") - F.col("first") + F.col("before")).alias("at"), "size", "hash", "row")


def _grow(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Blocks of all rounds, until each group has one node left."""
    rounds: list[DataFrame] = []
    left = nodes.agg(F.max("size")).first()[0] or 0
    while not rounds or left > 1:
        rounds.append(_stored(_blocks(nodes), "{}-{}".format(folder, len(rounds))))
        left = -(-left // BLOCK)
        nodes = rounds[-1].select("group", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("hash"), F.lit(None).alias("row"))
    return rounds


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks with their levels as strings, their top node and the rows they stand for."""
    block = F.floor(F.col("at") / BLOCK).alias("block")
    blocks = nodes.groupBy("group", block, "size").agg(F.array_sort(F.collect_list(F.struct("at", "hash", "row"))).alias("nodes"))
    blocks = blocks.select("group", "block", "size", F.col("nodes.row").alias("rows"), F.array_join("nodes.hash", "").alias("level0"))
    for i in range(LEVELS):
        # The whole group goes up one level while it has more than one node there.
        level = F.col("level{}".format(i))
        runs = F.sequence(F.lit(0), F.floor((F.char_length(level) - 1) / (FAN * HEX)).cast("int"))
        parents = F.transform(runs, lambda run: _digest(F.substring(level, run * (FAN * HEX) + 1, F.lit(FAN * HEX))))
        blocks = blocks.withColumn("level{}".format(i + 1), F.when(F.col("size") > FAN**i, F.array_join(parents, "")))
    levels = [F.col("level{}".format(i)) for i in range(LEVELS + 1)]
    return blocks.select("group", "block", "size", "rows", *levels[:-1], F.coalesce(*levels[::-1]).alias("top"))


def _flanks(level: Column, node: Column) -> Column:
    """The siblings of a node of one level."""
    run = node - node % FAN
    left = F.substring(level, run * HEX + 1, (node - run) * HEX)
    right = F.substring(level, (node + 1) * HEX + 1, (run + (FAN - 1) - node) * HEX)
    return F.struct(left.alias("left"), right.alias("right"))


def _hand_down(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``(row, leaf, siblings, ends)`` of the first round's nodes, from what lies above each group."""
    paths = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        nodes = blocks.join(paths, ["group", "block"]).select("*", F.posexplode("rows").alias("i", "row"))
        steps = [
            F.when(F.col("size") > FAN**i, _flanks(F.col("level{}".format(i)), F.floor(F.col("i") / FAN**i).cast("int")))
            for i in range(LEVELS)
        ]
        nodes = nodes.select(
            "group", (F.col("block") * BLOCK + F.col("i")).alias("block"), "row", F.substring("level0", F.col("i") * HEX + 1, F.lit(HEX)).alias("leaf"),
            F.concat(F.array_compact(F.array(*steps)), "above").alias("above"), "ends",
        )
        paths = nodes.select("group", "block", "above", "ends")
    return nodes.select("row", "leaf", F.col("above").alias("siblings"), "ends")
