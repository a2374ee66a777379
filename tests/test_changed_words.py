"""Changes to the word list: rescored stores and refitted valences. Also what the replay of
the request log keeps of uploaded files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from opinionlens.operators.scoring import Words, attach_scores
from opinionlens.plans import keyword_jobs, learning_jobs
from opinionlens.plans.analytics_jobs import labelled_texts
from opinionlens.sources import tables


def test_fitted_valences_are_measured_on_held_out_tweets(spark, data_dir, scratch):
    root = f"{scratch}/fit"
    fitted = learning_jobs.lexicon_weight_fit(spark, data_dir, store_dir=root)
    history = spark.read.parquet(f"{root}/history").orderBy("round").collect()
    assert [r.round for r in history] == [0, 1, 2, 3]
    held = labelled_texts(spark, data_dir).where("tweet_id % 5 = 0 AND full_text IS NOT NULL")
    target = F.when(F.col("label") == "positive", 1).when(F.col("label") == "negative", -1).otherwise(0)
    for row, column in ((history[0], "original_valence"), (history[-1], "fitted_valence")):
        words = Words.from_tables(fitted.select("term", F.col(column).alias("valence")), tables.modifiers(spark, data_dir))
        scored = attach_scores(held, words, "full_text")
        agreement = scored.agg(F.avg((F.signum("compound_score") == target).cast("double")), F.count("*")).first()
        assert abs(agreement[0] - row.agreement) < 1e-9 and agreement[1] == row.tweets


def test_replay_keeps_the_file_of_every_upload_request(spark, data_dir, scratch):
    keyword_jobs.append_requested_uploads(spark, data_dir, f"{scratch}/replay")
    names = {r.upload_id: (r.file_name, r.content) for r in tables.uploads(spark, data_dir).collect()}
    expected = Counter()
    for r in tables.search_requests(spark, data_dir).where("source = 'upload' AND keyword <> ''").collect():
        name, content = names.get(r.upload_id, ("", ""))
        if name.lower().endswith((".txt", ".text")):
            expected[name] += len(content.replace("\r\n", "\n").removesuffix("\n").split("\n"))
    stored = spark.read.parquet(f"{scratch}/replay/raw/txt").groupBy("dataset").count().collect()
    assert {r.dataset: r["count"] for r in stored} == dict(expected)
    assert spark.read.parquet(f"{scratch}/replay/text").where("format = 'txt'").count() > 0
