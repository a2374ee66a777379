"""Analytics jobs compared with their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from opinionlens.plans import analytics_jobs as jobs
from opinionlens.plans import analytics_sql as sql
from tests.compare import assert_same, duck

NAMES = [
    "daily_sentiment_trend", "sentiment_shift_days", "rolling_7day_sentiment",
    "engagement_weighted_sentiment", "late_fetch_report", "keyword_request_volume",
    "language_mix", "rating_consensus", "rater_reliability", "keyword_cooccurrence",
    "multi_keyword_match",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name):
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), getattr(sql, name.upper()))


@pytest.mark.parametrize("name", ["rating_consensus", "language_mix", "multi_keyword_match"])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), getattr(sql, name.upper()))


def test_approx_distinct_users_within_five_percent(spark, data_dir):
    exact = {r.keyword: r.n for r in spark.read.parquet(f"{data_dir}/tweet_archive.parquet")
             .groupBy("keyword").agg(F.count_distinct("user.screen_name").alias("n")).collect()}
    for r in jobs.approx_distinct_users(spark, data_dir).collect():
        assert abs(r.users_estimate - exact[r.keyword]) <= 0.05 * exact[r.keyword]


def test_approx_top_terms_bounds(spark, data_dir):
    from opinionlens.functions.text import tokens
    a = spark.read.parquet(f"{data_dir}/tweet_archive.parquet").where("full_text is not null")
    toks = a.select(F.explode(tokens(F.col("full_text"))).alias("t")).select(F.lower("t").alias("t"))
    counts = {r.t: r.n for r in toks.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    got = {r.term: r.count_estimate for r in jobs.approx_top_terms(spark, data_dir).collect()}
    assert len(got) <= 100
    assert {t for t, c in counts.items() if c > 0.01 * n} <= set(got)
    assert all(abs(v - counts[t]) <= 0.001 * n and counts[t] >= 0.005 * n for t, v in got.items())


def test_approx_quantiles_within_rank_error(spark, data_dir):
    from collections import defaultdict

    from opinionlens.plans import tweet_jobs

    scores = defaultdict(list)
    for r in tweet_jobs.scored_candidates(spark, data_dir).select("keyword", "compound_score").collect():
        if r.compound_score is not None:
            scores[r.keyword].append(r.compound_score)
    for r in jobs.approx_compound_quantiles(spark, data_dir).collect():
        vals = sorted(scores[r.keyword])
        n = len(vals)
        assert r.n == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            # A value covers the ranks from the count of scores below it to the
            # count at or below it; under this reading exact quantiles pass.
            below = vals.index(q)
            at_or_below = n - vals[::-1].index(q)
            target = p * n
            assert below - 0.01 * n <= target <= at_or_below + 0.01 * n, (r.keyword, p, q)
