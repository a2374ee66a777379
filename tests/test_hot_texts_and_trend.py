"""Frequent texts spread over tasks, words with two kinds, and the hourly trend on
small streams with hand-worked counts."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from opinionlens.operators.scoring import Words, attach_scores, score_texts
from opinionlens.sources.tables import TWEET_ARCHIVE


@pytest.fixture(scope="module")
def words(spark):
    return Words.from_tables(
        spark.createDataFrame([("good", 2.0), ("awful", -3.0)], "term string, valence double"),
        spark.createDataFrame([("barely", "dampener"), ("barely", "negator")], "term string, kind string"))


@pytest.fixture
def settings(spark):
    old = {}

    def change(**values):
        for key, value in values.items():
            key = "spark.sql." + key.replace("__", ".")
            old.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield change
    for key, value in old.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_a_word_acts_by_all_its_kinds(spark, words):
    scores = {r.text: r.compound_score for r in score_texts(
        spark.createDataFrame([("barely good",)], "text string"), words).collect()}
    total = (2.0 - 0.293) * -0.74
    assert scores == {"barely good": round(total / (total**2 + 15) ** 0.5, 4)}


def test_a_frequent_text_and_missing_texts_are_spread_over_tasks(spark, words, settings):
    settings(autoBroadcastJoinThreshold="-1", adaptive__advisoryPartitionSizeInBytes="64k",
             adaptive__skewJoin__skewedPartitionThresholdInBytes="64k", adaptive__skewJoin__skewedPartitionFactor="2")
    text = F.when(F.col("id") % 10 < 7, "good").when(F.col("id") % 10 < 9, F.concat(F.lit("awful "), "id"))
    rows = spark.range(0, 400_000, 1, 16).select("id", text.alias("text"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
    scored = attach_scores(rows, words, "text").select("id", "text", "more", "compound_score", F.spark_partition_id().alias("task"))
    kind = F.coalesce(F.substring_index("text", " ", 1), F.lit("none"))
    found = {r.kind: r for r in scored.groupBy(kind.alias("kind")).agg(
        F.count("*").alias("n"), F.count_distinct("task").alias("tasks"), F.max("compound_score").alias("score"),
        F.max(F.length("more"))).collect()}
    assert {k: (r.n, r.score) for k, r in found.items()} == {
        "good": (280_000, 0.4588), "awful": (80_000, -0.6124), "none": (40_000, None)}
    assert found["good"].tasks > 3 and found["none"].tasks > 3
