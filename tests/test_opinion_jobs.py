"""Jobs over past requests, complaints, erasure and search, compared with reference SQL."""

import pytest

from opinionlens.plans import complaint_jobs, dashboard_jobs, erasure_jobs, history_jobs
from opinionlens.plans import opinion_sql as sql
from tests.compare import assert_same, duck

CASES = [
    (history_jobs.request_history_report, sql.REQUEST_HISTORY_REPORT),
    (complaint_jobs.complaint_terms, sql.COMPLAINT_TERMS),
    (complaint_jobs.spreading_complaints, sql.SPREADING_COMPLAINTS),
    (erasure_jobs.author_erasure, sql.AUTHOR_ERASURE),
    (dashboard_jobs.ranked_tweet_search, sql.RANKED_TWEET_SEARCH),
]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, reference):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), reference)
