"""The manifest against a plain tree over made-up rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from starforge.llm.manifest import build_manifest, fold, record_hash, siblings_hash

COLUMNS = ["doc_id", "text"]


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else "{}:{}".format(len(str(v).encode()), v) for v in values))


def grow(nodes: list[str]) -> tuple[str, list[str]]:
    """The top node and, per leaf, its siblings joined, from its own level up."""
    siblings, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for i, leaves in enumerate(below):
            own = "".join(n for j, n in enumerate(runs[i // 8]) if j != i % 8)
            for k in leaves:
                siblings[k] += own
        below = [sum(below[i : i + 8], []) for i in range(0, len(below), 8)]
        nodes = [digest(*run) for run in runs]
    return nodes[0], siblings


def test_roots_and_proofs_equal_those_of_a_plain_tree(spark):
    sizes = {None: 1, "A": 8, "a": 9, "b": 600, "c": 64, "d": 2, "e": 513, "f": 1, "g": 3, "é": 65}
    rows = [(g, i if i else None, None if i == 1 else "tëxt {}".format(i), "x", "y") for g, n in sizes.items() for i in range(n)]
    rows.append(("a", 3, "tëxt 3", "x", "y"))  # a repeated row
    docs = spark.createDataFrame(rows, "lang string, doc_id long, text string, `root` string, `group` string")
    groups = [sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0)) for g in sizes]
    trees = [grow([leaf(*r[1:3]) for r in own]) for own in groups]
    root, above = grow([top for top, _ in trees])
    expected = sorted(
        (repr(r[0]), repr(r[1]), leaf(*r[1:3]), top, root, digest(path + more))
        for own, (top, paths), more in zip(groups, trees, above) for r, path in zip(own, paths)
    )
    manifest = build_manifest(docs.repartition(5), COLUMNS, keep=["lang", "doc_id", "root"]).cache()
    got = manifest.select("row.lang", "row.doc_id", "leaf", "subroot", "root", siblings_hash(F.col("siblings"))).collect()
    assert sorted((repr(r[0]), repr(r[1]), *r[2:]) for r in got) == expected
    assert manifest.filter(fold(F.col("leaf"), F.col("siblings")) == F.col("root")).count() == len(rows)
    changed = record_hash(F.col("row.doc_id"), F.lit("another text"))
    assert manifest.filter(fold(changed, F.col("siblings")) == F.col("root")).count() == 0
    manifest.unpersist()
    assert build_manifest(docs.limit(0), COLUMNS).count() == 0
