"""Reference SQL (DuckDB dialect) for the per-keyword jobs and store refreshes."""

from __future__ import annotations

from opinionlens.plans.tweet_sql import LATEST_ORDER, _with, scoring_ctes
from opinionlens.plans.video_sql import _PARSED

_TWEET_BATCHES = f"""
kw AS (SELECT DISTINCT keyword FROM search_requests
       WHERE source = 'twitter' AND keyword IS NOT NULL AND keyword <> ''),
cand AS (SELECT * FROM tweet_archive WHERE lang = 'en' AND keyword IN (SELECT keyword FROM kw)
         QUALIFY row_number() OVER (PARTITION BY keyword, id ORDER BY {LATEST_ORDER}) = 1),
batches AS (SELECT * FROM cand
            QUALIFY row_number() OVER (PARTITION BY keyword
                    ORDER BY coalesce(retweet_count, 0) + coalesce(favorite_count, 0) DESC, id) <= 10)"""

_SCORED_BATCHES = """
scored AS (
  SELECT b.keyword, CAST(b.id AS VARCHAR) AS tweet_id, b.full_text, b."user".name AS "user",
         b.retweet_count, b.favorite_count, b.lang,
         CASE WHEN b.retweeted THEN 'true' WHEN NOT b.retweeted THEN 'false' END AS retweeted,
         s.compound_score, s.positive_score, s.negative_score
  FROM batches b LEFT JOIN text_scores s ON s.text = b.full_text)"""

SCORED_STORE_REFRESH = _with(_TWEET_BATCHES, scoring_ctes("batches", "full_text"), _SCORED_BATCHES) + """
SELECT * FROM scored"""

SCORED_STORE_READ = SCORED_STORE_REFRESH + " WHERE keyword = '007'"

TWEET_KEYWORD_REPORT = _with(
    _TWEET_BATCHES.replace(
        "SELECT DISTINCT keyword FROM search_requests\n       WHERE source = 'twitter' AND keyword IS NOT NULL AND keyword <> ''",
        "SELECT 'novaphone' AS keyword"),
    scoring_ctes("batches", "full_text"), _SCORED_BATCHES,
) + """
SELECT * FROM scored"""

_VIDEO_BATCHES = """
vkw AS (SELECT DISTINCT keyword FROM search_requests
        WHERE source = 'youtube' AND keyword IS NOT NULL AND keyword <> ''),
picked AS (SELECT keyword, arg_max(response_id, (fetched_at, response_id)) AS response_id
           FROM parsed WHERE keyword IN (SELECT keyword FROM vkw) GROUP BY keyword),
batches AS (SELECT i.* FROM items i JOIN picked p ON p.response_id = i.response_id
            WHERE i.video_id IS NOT NULL)"""

_SCORED_VIDEO = """
scored AS (
  SELECT b.keyword, b.position, b.video_id, b.title AS video_title, b.description, b.channel_title,
         s.compound_score, s.positive_score, s.negative_score
  FROM batches b LEFT JOIN text_scores s ON s.text = b.title)"""

VIDEO_STORE_REFRESH = _with(_PARSED, _VIDEO_BATCHES, scoring_ctes("batches", "title"), _SCORED_VIDEO) + """
SELECT * FROM scored"""

VIDEO_KEYWORD_REPORT = _with(
    _PARSED,
    _VIDEO_BATCHES.replace(
        "SELECT DISTINCT keyword FROM search_requests\n        WHERE source = 'youtube' AND keyword IS NOT NULL AND keyword <> ''",
        "SELECT 'novaphone' AS keyword"),
    scoring_ctes("batches", "title"), _SCORED_VIDEO,
) + """
SELECT * FROM scored"""
