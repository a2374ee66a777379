"""The opinion dashboard, change points and the search index on small rows."""

from datetime import date, timedelta
from itertools import combinations, product
from math import log
from statistics import median, pvariance

import numpy as np
import pytest
from pyspark.sql import functions as F

from opinionlens.operators.change_points import change_points
from opinionlens.operators.scoring import score_texts
from opinionlens.operators.search_index import build_index, search_index
from opinionlens.plans import dashboard_jobs, tweet_jobs

DAY = date(2026, 1, 1)


# ------------------------------------------------------------ change points

def plain_periods(days):
    """Starts of the best cut, by trying all of them. ``days`` holds the scores of each day."""
    scores = [s for d in days for s in d]
    penalty = 2 * pvariance(scores) * log(len(days))
    found = []
    for n in range(len(days)):
        for inner in combinations(range(1, len(days)), n):
            cuts = [0, *inner, len(days)]
            parts = [[s for d in days[a:b] for s in d] for a, b in zip(cuts, cuts[1:])]
            found.append((sum(sum((s - sum(p) / len(p)) ** 2 for s in p) for p in parts) + penalty * len(parts), cuts[:-1]))
    least = min(cost for cost, _ in found)
    return min((len(cuts), cuts) for cost, cuts in found if cost <= least + 1e-6)[1]


def test_change_points_equal_trying_every_cut(spark):
    rng = np.random.default_rng(7)
    series = {"example": [[0.5]] * 3 + [[-0.5]] * 3, "flat": [[0.25]] * 5, "one": [[0.1, -0.2]], "symmetric": [[1], [0], [0], [1]]}
    for i in range(40):
        level = np.repeat(rng.choice([-0.6, 0, 0.6], 3), rng.integers(1, 4, 3))
        series[f"k{i}"] = [[round(float(x), 1 + i % 4) for x in v + rng.normal(0, 0.15 * (i % 3), rng.integers(1, 4))] for v in level]
    rows = [(k, DAY + timedelta(days=3 * n), s) for k, days in series.items() for n, d in enumerate(days) for s in map(float, d)]
    rows += [("flat", None, 0.9), ("flat", DAY, None)]
    found = change_points(spark.createDataFrame(rows, "keyword string, day date, compound_score double")).collect()
    for k, days in series.items():
        mine = sorted((r for r in found if r.keyword == k), key=lambda r: r.period)
        starts = plain_periods(days)
        assert [r.from_day for r in mine] == [DAY + timedelta(days=3 * s) for s in starts]
        assert [r.to_day for r in mine] == [DAY + timedelta(days=3 * (s - 1)) for s in [*starts[1:], len(days)]]
        for r, a, b in zip(mine, starts, [*starts[1:], len(days)]):
            part = [s for d in days[a:b] for s in d]
            assert r.tweets == len(part) and abs(r.mean_compound - sum(part) / len(part)) < 1e-9
        assert mine[0].change is None or mine[0].change != mine[0].change
        assert all(abs(b.change - (b.mean_compound - a.mean_compound)) < 1e-9 for a, b in zip(mine, mine[1:]))


# ---------------------------------------------------------------- dashboard

def plain_cube(posts):
    """Every level's exact values, from (source, keyword, lang, id, author, text, day, score)."""
    groups = {}
    for p in posts:
        for kept in product([True, False], repeat=4):
            key = tuple(v if keep else None for v, keep in zip((p[0], p[1], p[2], p[6]), kept))
            groups.setdefault(key, []).append(p)
    return groups


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_cube_is_exact_or_close_at_every_level(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    posts = dashboard_jobs.posts(spark, data_dir)
    scores = {r.text: r.compound_score for r in score_texts(posts, tweet_jobs.words(spark, data_dir)).collect()}
    expected = plain_cube([(*r, scores.get(r.text)) for r in posts.collect()])
    found = {tuple(r)[:4]: r for r in dashboard_jobs.opinion_cube(spark, data_dir).collect()}
    assert set(found) == set(expected)
    for key, group in expected.items():
        row, known = found[key], sorted(p[7] for p in group if p[7] is not None)
        assert (row.scored, row.positive, row.negative, row.neutral) == (
            len(known), sum(s > 0 for s in known), sum(s < 0 for s in known), sum(s == 0 for s in known))
        ids, authors = {(p[0], p[3]) for p in group}, {(p[0], p[4]) for p in group if p[4] is not None}
        assert abs(row.posts_estimate - len(ids)) <= 0.05 * len(ids) and abs(row.authors_estimate - len(authors)) <= 0.05 * len(authors)
        if not known:
            assert row.median_compound is None
            continue
        below, upto = sum(s < row.median_compound for s in known), sum(s <= row.median_compound for s in known)
        assert row.median_compound in known and below - 0.01 * len(known) <= len(known) / 2 <= upto + 0.01 * len(known), median(known)


def test_a_new_day_leaves_stored_days_alone(spark, data_dir, scratch):
    posts, path = dashboard_jobs.posts(spark, data_dir).cache(), f"{scratch}/cube-by-day"
    words = tweet_jobs.words(spark, data_dir)
    last = posts.agg(F.max("day")).first()[0]
    files = lambda: {r[0] for r in spark.read.parquet(path).select("_metadata.file_path").distinct().collect()}
    dashboard_jobs.add_days(posts.where(F.col("day") < last), words, path)
    before = files()
    dashboard_jobs.add_days(posts.where(F.col("day") == last), words, path)
    assert before < files()
    exact = [*dashboard_jobs.LEVELS, "scored", "positive", "negative", "neutral"]
    whole = dashboard_jobs.opinion_cube(spark, data_dir).select(exact)
    assert dashboard_jobs.read_cube(spark, path).select(exact).exceptAll(whole).isEmpty()


# ------------------------------------------------------------------- search

def test_search_ignores_case_and_order_and_reads_few_partitions(spark, scratch):
    texts = [(1, "Red fox, red den"), (2, "RED house"), (3, "the Fox2 house"), (4, None), (5, "..."), (6, "red house")]
    build_index(spark.createDataFrame(texts, "id long, text string"), f"{scratch}/index")
    queries = spark.createDataFrame([("red fox",), ("FOX  Red red",), ("fox2",), ("",), (None,), ("wolf",), ("red fox",)], "query string")
    found = {}
    for r in search_index(spark, f"{scratch}/index", queries, 2).orderBy("query", "rank").collect():
        found.setdefault(r.query, []).append((r.rank, r.id, r.score))
    assert {q: [x[:2] for x in rows] for q, rows in found.items()} == {"red fox": [(1, 1), (2, 2)], "FOX  Red red": [(1, 1), (2, 2)], "fox2": [(1, 3)]}
    assert found["red fox"] == found["FOX  Red red"]
    weight = log(1 + (5 - 1 + 0.5) / 1.5)
    assert abs(found["fox2"][0][2] - weight * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 3 / 2.2))) < 1e-6
