"""Tweet jobs compared with their reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from opinionlens.plans import tweet_jobs as jobs
from opinionlens.plans import tweet_sql as sql
from tests.compare import assert_same, duck

CASES = [
    ("lexicon_load", jobs.lexicon_load, sql.LEXICON_LOAD),
    ("sentiment_score", jobs.sentiment_score, sql.SENTIMENT_SCORE),
    ("token_valence", jobs.token_valence, sql.TOKEN_VALENCE),
    ("polarity_label", jobs.polarity_label, sql.POLARITY_LABEL),
    ("score_attach", jobs.score_attach, sql.SCORE_ATTACH),
    ("tweet_scoring_all", jobs.tweet_scoring_all, sql.TWEET_SCORING_ALL),
    ("polarity_counts", jobs.polarity_counts, sql.POLARITY_COUNTS),
    ("polarity_shares", jobs.polarity_shares, sql.POLARITY_SHARES),
    ("compound_histogram", jobs.compound_histogram, sql.COMPOUND_HISTOGRAM),
    ("polarity_counts_first_group", jobs.polarity_counts_first_group,
     sql.POLARITY_COUNTS_FIRST_GROUP),
    ("score_scatter", jobs.score_scatter, sql.SCORE_SCATTER),
    ("binned_score_scatter", jobs.binned_score_scatter, sql.BINNED_SCORE_SCATTER),
    ("score_pairs", jobs.score_pairs, sql.SCORE_PAIRS),
    ("top_positive", jobs.top_positive, sql.TOP_POSITIVE),
    ("top_negative", jobs.top_negative, sql.TOP_NEGATIVE),
    ("tweet_flatten", jobs.tweet_flatten, sql.TWEET_FLATTEN),
    ("tweet_search", jobs.tweet_search, sql.TWEET_SEARCH),
    ("tweet_raw_upsert", jobs.tweet_raw_upsert, sql.TWEET_RAW_UPSERT),
    ("tweet_latest_snapshot", jobs.tweet_latest_snapshot, sql.TWEET_LATEST_SNAPSHOT),
    ("duplicate_records", jobs.duplicate_records, sql.DUPLICATE_RECORDS),
    ("tweet_validation", jobs.tweet_validation, sql.TWEET_VALIDATION),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, job, reference):
    assert_same(job(spark, data_dir), duck(data_dir), reference)


@pytest.mark.parametrize("name,job,reference", CASES[:8], ids=[c[0] for c in CASES[:8]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, reference):
    assert_same(job(spark, odd_dir), duck(odd_dir), reference)
