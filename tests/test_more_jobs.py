"""Profiles, term analyses, upload routing and the keyword jobs compared with
their reference SQL."""

from __future__ import annotations

import pytest

from opinionlens.plans import analytics_jobs, analytics_sql, keyword_jobs, keyword_sql
from opinionlens.plans import upload_jobs, upload_sql
from tests.compare import assert_same, duck

CASES = [
    (analytics_jobs.user_sentiment_profile, analytics_sql.USER_SENTIMENT_PROFILE),
    (analytics_jobs.lexicon_coverage, analytics_sql.LEXICON_COVERAGE),
    (analytics_jobs.emoticon_usage, analytics_sql.EMOTICON_USAGE),
    (analytics_jobs.frequent_terms_by_polarity, analytics_sql.FREQUENT_TERMS_BY_POLARITY),
    (analytics_jobs.scorer_label_agreement, analytics_sql.SCORER_LABEL_AGREEMENT),
    (upload_jobs.upload_format_routing, upload_sql.UPLOAD_FORMAT_ROUTING),
    (upload_jobs.upload_text_lines, upload_sql.UPLOAD_TEXT_LINES),
    (upload_jobs.upload_duplicates, upload_sql.UPLOAD_DUPLICATES),
    (keyword_jobs.scored_store_refresh, keyword_sql.SCORED_STORE_REFRESH),
    (keyword_jobs.scored_store_read, keyword_sql.SCORED_STORE_READ),
    (keyword_jobs.tweet_keyword_report, keyword_sql.TWEET_KEYWORD_REPORT),
    (keyword_jobs.video_store_refresh, keyword_sql.VIDEO_STORE_REFRESH),
    (keyword_jobs.video_keyword_report, keyword_sql.VIDEO_KEYWORD_REPORT),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, reference):
    assert_same(job(spark, data_dir), duck(data_dir), reference)


@pytest.mark.parametrize("job,reference", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, reference):
    assert_same(job(spark, odd_dir), duck(odd_dir), reference)
