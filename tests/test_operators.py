"""Operator rules on small rows built here, including odd ones: ties, NULLs,
empty classes, repeated keys and keywords that look like numbers."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinionlens.operators import report, tweets
from opinionlens.operators.matching import match_counts
from opinionlens.operators.scoring import Words, attach_scores, score_texts, token_valences
from opinionlens.plans import stores
from opinionlens.sources.tables import TWEET_ARCHIVE


def _scores(spark, values):
    return spark.createDataFrame(
        [("k", str(i + 1), v) for i, v in enumerate(values)],
        "keyword string, tweet_id string, compound_score double",
    )


def test_polarity_counts_sum_classes_and_shares_round_half_even(spark):
    df = _scores(spark, [0.5, 0.5, 0.8, -0.3, -0.6, 0.0, 0.0, 0.0, None])
    counts = report.polarity_counts(df).collect()[0]
    assert (counts.positive, counts.negative, counts.neutral) == (3, 2, 3)
    shares = {r.polarity: r.share for r in report.polarity_shares(report.polarity_counts(df)).collect()}
    assert shares == {"positive": 38, "negative": 25, "neutral": 38}
    first = report.polarity_counts_first_group(report.compound_histogram(df)).collect()[0]
    assert (first.positive, first.negative, first.neutral) == (2, 1, 3)


def test_shares_leave_out_empty_classes(spark):
    df = _scores(spark, [0.2] + [0.0] * 7)
    shares = {r.polarity: r.share for r in report.polarity_shares(report.polarity_counts(df)).collect()}
    assert shares == {"positive": 12, "neutral": 88}


def test_top_k_breaks_ties_by_id_and_may_be_empty(spark):
    df = _scores(spark, [0.5] * 7)
    tie = [F.col("tweet_id").cast("decimal(20,0)")]
    top = report.top_positive(df, ["keyword"], tie, ["tweet_id"]).orderBy("rank").collect()
    assert [r.tweet_id for r in top] == ["1", "2", "3", "4", "5"]
    assert report.top_negative(df, ["keyword"], tie, ["tweet_id"]).count() == 0


def test_scatter_keeps_exact_values_and_weights(spark):
    df = spark.createDataFrame(
        [("k", 0.554, 0.0), ("k", 0.554, 0.0), ("k", 0.19, 0.524)],
        "keyword string, positive_score double, negative_score double",
    )
    got = sorted(tuple(r) for r in report.score_scatter(df).collect())
    assert got == [("k", 0.19, 0.524, 1), ("k", 0.554, 0.0, 2)]
    bins = sorted(tuple(r) for r in report.binned_score_scatter(df).collect())
    assert bins == [("k", 3, 10, 1), ("k", 11, 0, 2)]


def _words(spark):
    lex = spark.createDataFrame([("good", 2.0), ("awful", -3.0), (":)", 2.0)], "term string, valence double")
    mods = spark.createDataFrame(
        [("very", "booster"), ("slightly", "dampener"), ("not", "negator"), ("but", "contrast")],
        "term string, kind string",
    )
    return Words.from_tables(lex, mods)


def test_worked_scoring_examples(spark):
    cases = {
        "the food is good": (0.4588, 0.5, 0.0),
        "the food is GOOD": (0.5766, 0.554, 0.0),
        "the food is very good": (0.5095, 0.452, 0.0),
        "the food is slightly good": (0.4033, 0.404, 0.0),
        "the food is not good": (-0.357, 0.0, 0.383),
        "not very good": (-0.4013, 0.0, 0.574),
        "good food but awful service": (-0.6705, 0.19, 0.524),
        "the food is good!!": (0.555, 0.544, 0.0),
        "the food is good??": (0.5204, 0.528, 0.0),
        ":)": (0.4588, 1.0, 0.0),
        "the food arrived!": (0.0, 0.0, 0.0),
        "": (0.0, 0.0, 0.0),
    }
    df = spark.createDataFrame([(t,) for t in cases] + [(None,)], "text string")
    got = {r.text: (r.compound_score, r.positive_score, r.negative_score)
           for r in score_texts(df, _words(spark)).collect()}
    assert got == cases


def test_attach_keeps_rows_and_null_text_gets_null(spark):
    df = spark.createDataFrame([(1, "good"), (2, "good"), (3, None)], "id int, text string")
    rows = {r.id: r.compound_score for r in attach_scores(df, _words(spark), "text").collect()}
    assert rows == {1: 0.4588, 2: 0.4588, 3: None}


def _record(i, kw, fetched, rt, text="t"):
    import datetime as dt
    ts = dt.datetime(2026, 1, 1) + dt.timedelta(hours=fetched)
    return (i, kw, ts, ts, text, ("n", "s", 1, False), rt, 0, "en", False)


def test_upsert_keeps_latest_and_is_idempotent(spark, scratch):
    path = f"{scratch}/upsert-test/raw"
    keys, order = ["keyword", "id"], tweets.RECORD_ORDER
    stored = spark.createDataFrame([_record(1, "007", 1, 0), _record(2, "007", 1, 0), _record(2, "7", 1, 0)], TWEET_ARCHIVE)
    stores.upsert(spark, path, stored, TWEET_ARCHIVE, keys, order)
    incoming = spark.createDataFrame(
        [_record(2, "007", 2, 5), _record(3, "007", 1, 1), _record(3, "007", 3, 2), _record(2, "007", 0, 9)],
        TWEET_ARCHIVE,
    )
    stores.upsert(spark, path, incoming, TWEET_ARCHIVE, keys, order)
    stores.upsert(spark, path, incoming, TWEET_ARCHIVE, keys, order)
    got = sorted((r.keyword, r.id, r.retweet_count) for r in stores.read_store(spark, path, TWEET_ARCHIVE).collect())
    assert got == [("007", 1, 0), ("007", 2, 5), ("007", 3, 2), ("7", 2, 0)]
    only = stores.read_store(spark, path, TWEET_ARCHIVE, ["007"]).select("keyword").distinct().collect()
    assert [r.keyword for r in only] == ["007"]


def test_flatten_writes_ids_and_flags_as_text(spark):
    df = spark.createDataFrame([_record(1234567890123456789, "k", 1, 0)], TWEET_ARCHIVE)
    r = tweets.flatten(df).collect()[0]
    assert (r.tweet_id, r.retweeted, r.user) == ("1234567890123456789", "false", "n")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from([-0.5, -0.1, 0.0, 0.1, 0.5, 0.9])), max_size=30),
       st.integers(min_value=1, max_value=5))
def test_counts_sum_to_scored_rows_whatever_the_partitioning(spark, values, parts):
    df = _scores(spark, values).repartition(parts)
    rows = report.polarity_counts(df).collect()
    scored = sum(v is not None for v in values)
    total = sum(r.positive + r.negative + r.neutral for r in rows)
    assert total == scored


def test_scoring_plan_is_native_and_broadcasts_the_word_table(spark):
    df = spark.createDataFrame([("good food",)], "text string")
    plan = score_texts(df, _words(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_token_rows_are_neither_sorted_nor_collected(spark):
    df = spark.createDataFrame([("good food but Bad service",)], "text string")
    for scored in (score_texts(df, _words(spark)), token_valences(df, _words(spark))):
        plan = scored._jdf.queryExecution().executedPlan().toString()
        after_explode = plan[:plan.index("Generate posexplode")]
        assert "Window" not in after_explode and "collect_list" not in after_explode


def test_latest_shuffles_each_value_once(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (1, 7, "c"), (2, None, "d")], "id int, n int, text string")
    newest = tweets.latest(df, ["id"], ["n"])
    assert sorted(tuple(r) for r in newest.collect()) == [(1, 7, "c"), (2, None, "d")]
    assert "max_by" not in newest._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_limited_per_group_before_the_shuffle(spark):
    df = _scores(spark, [0.1, 0.2, 0.3])
    tie = [F.col("tweet_id")]
    plan = report.top_positive(df, ["keyword"], tie, ["tweet_id"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_keyword_partition_read_is_pruned(spark, scratch):
    path = f"{scratch}/prune-test/scored"
    schema = T.StructType([T.StructField("keyword", T.StringType()), T.StructField("v", T.IntegerType())])
    stores.overwrite_partitions(spark.createDataFrame([("007", 1), ("7", 2)], schema), path)
    df = stores.read_store(spark, path, schema, ["007"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(keyword" in plan
    assert [tuple(r) for r in df.collect()] == [("007", 1)]


def test_custom_scorer_runs_once_per_text_and_keeps_rows(spark):
    import pandas as pd

    from opinionlens.operators.scoring import attach_custom_scores

    def by_length(texts: pd.Series) -> pd.DataFrame:
        n = texts.str.len().astype("float64")
        return pd.DataFrame({"compound_score": n / 10, "positive_score": n, "negative_score": -n})

    df = spark.createDataFrame([(1, "ab"), (2, "ab"), (3, None), (4, "abcd")], "id int, text string")
    got = {r.id: (r.compound_score, r.positive_score) for r in
           attach_custom_scores(df, "text", by_length).collect()}
    assert got == {1: (0.2, 2.0), 2: (0.2, 2.0), 3: (None, None), 4: (0.4, 4.0)}


@settings(max_examples=12, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("aAbBéÉß😀. ", max_size=9)), max_size=12),
       st.lists(st.text("aAbBéÉß😀. ", max_size=5), max_size=6))
def test_keyword_matches_equal_brute_force(spark, texts, keywords):
    found = match_counts(spark.createDataFrame([(t,) for t in texts + texts[:2]], "text string"),
                         spark.createDataFrame([(k,) for k in [*keywords, *keywords[:1], None]], "keyword string"))
    distinct = {t for t in texts if t is not None}
    assert {tuple(r) for r in found.collect()} == {
        (k, sum(k in t for t in distinct), sum(k.lower() in t.lower() for t in distinct)) for k in keywords}
