"""From raw documents to a mixed, tokenised training corpus.

Each stage takes what its predecessor kept, as stored Parquet, and returns what it keeps.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.decontaminate import decontaminate
from starforge.llm.mixing import mix_sources
from starforge.llm.simhash import near_duplicates
from starforge.llm.tokens import token_index, write_tokens
from starforge.llm.toxicity import THRESHOLD, fit_network, in_held_out, score_texts
from starforge.session import read_table, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    labels = read_table(spark, sf_dir, "labels").filter(~in_held_out(F.col("doc_id")))
    scored = score_texts(docs, "text", fit_network(docs, labels), name="toxicity score")
    return scored.filter(F.col("toxicity score") < THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the least id, then the least hash of its text."""
    # Ids may repeat, with the same text or another; equal rows count once.
    rows = docs.withColumn("kept row", F.struct("doc_id", F.xxhash64("text").alias("copy")))
    groups = near_duplicates(rows, key="kept row")
    first = groups.filter(F.col("kept row") == F.col("component_id")).select("kept row")
    return rows.join(first, "kept row", "left_semi").dropDuplicates(["kept row"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    return mix_sources(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the corpus; returns where each document lies in them."""
    target = run_dir(spark, "corpus")
    write_tokens(docs, target, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_index(spark, target).withColumnRenamed("key", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("token files", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over ``documents``, each stored in the shared folder before the next."""
    folder = run_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = "{}/{}".format(folder, i)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
