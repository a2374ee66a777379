"""Video jobs compared with their reference SQL."""

from __future__ import annotations

import pytest

from opinionlens.plans import video_jobs as jobs
from opinionlens.plans import video_sql as sql
from tests.compare import assert_same, duck

CASES = [
    ("video_response_parse", jobs.video_response_parse, sql.VIDEO_RESPONSE_PARSE),
    ("video_flatten", jobs.video_flatten, sql.VIDEO_FLATTEN),
    ("video_response_errors", jobs.video_response_errors, sql.VIDEO_RESPONSE_ERRORS),
    ("video_search", jobs.video_search, sql.VIDEO_SEARCH),
    ("video_raw_upsert", jobs.video_raw_upsert, sql.VIDEO_RAW_UPSERT),
    ("video_etag_versions", jobs.video_etag_versions, sql.VIDEO_ETAG_VERSIONS),
    ("video_scoring_all", jobs.video_scoring_all, sql.VIDEO_SCORING_ALL),
    ("channel_sentiment_profile", jobs.channel_sentiment_profile, sql.CHANNEL_SENTIMENT_PROFILE),
    ("title_description_agreement", jobs.title_description_agreement,
     sql.TITLE_DESCRIPTION_AGREEMENT),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, job, reference):
    assert_same(job(spark, data_dir), duck(data_dir), reference)


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, reference):
    assert_same(job(spark, odd_dir), duck(odd_dir), reference)
