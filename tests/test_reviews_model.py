"""The star model beats the majority class on held-out reviews by at least 0.10."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starforge.plans import reviews


def test_star_model_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    pred = reviews.review_star_model(spark, folder)
    truth = reviews.current_reviews(spark.read.parquet(folder + "/reviews.parquet")).filter(
        reviews.held_out()
    ).select("review_id", "stars")
    joined = pred.join(truth, "review_id")
    n = joined.count()
    assert n == truth.count() == pred.count()
    acc = joined.filter(F.col("predicted") == F.col("stars")).count() / n
    majority = truth.groupBy("stars").count().agg(F.max("count")).first()[0] / n
    mae = joined.agg(F.avg(F.abs(F.col("predicted") - F.col("stars")))).first()[0]
    assert acc >= majority + 0.10, (acc, majority)
    assert mae < 1.0


def test_training_texts_are_cut_into_terms_once(spark, data_dir):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        read.add(1)
        return text

    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "reviews.parquet"))
    reviews.build_review_star_model(rows.withColumn("text", seen("text")), reviews.held_out())
    assert 0 < read.value <= rows.count()
