"""Reference SQL (DuckDB dialect) stating what the video jobs return."""

from __future__ import annotations

from opinionlens.plans.tweet_sql import _with, scoring_ctes

_ITEM_TYPE = (
    '{"items": [{"kind": "VARCHAR", "etag": "VARCHAR", '
    '"id": {"kind": "VARCHAR", "videoId": "VARCHAR"}, '
    '"snippet": {"publishedAt": "VARCHAR", "title": "VARCHAR", "description": "VARCHAR", '
    '"channelTitle": "VARCHAR"}}]}'
)

_PARSED = f"""
outcomes AS (
  SELECT response_id, keyword, fetched_at, http_status, body,
         CASE WHEN http_status <> 200 THEN 'http_' || http_status
              WHEN body IS NULL THEN 'null_body'
              WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'invalid_json'
         END AS reason
  FROM video_responses),
parsed AS (
  SELECT response_id, keyword, fetched_at, json_transform(body, '{_ITEM_TYPE}') AS t
  FROM outcomes WHERE reason IS NULL),
items AS (
  SELECT response_id, keyword, fetched_at, position::INTEGER AS position,
         item.etag AS etag, item.id.kind AS item_kind, item.id.videoId AS video_id,
         item.snippet.title AS title, item.snippet.description AS description,
         item.snippet.channelTitle AS channel_title, item.snippet.publishedAt AS published_at
  FROM (SELECT response_id, keyword, fetched_at,
               unnest(generate_series(0, len(t.items) - 1)) AS position, unnest(t.items) AS item
        FROM parsed WHERE t.items IS NOT NULL))"""

_RAW = """
raw AS (
  SELECT keyword, etag, response_id, fetched_at, video_id, title, description, channel_title
  FROM items WHERE etag IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY keyword, etag
                             ORDER BY fetched_at DESC, response_id DESC, position) = 1)"""

VIDEO_RESPONSE_PARSE = _with(_PARSED) + """
SELECT * FROM items"""

VIDEO_FLATTEN = _with(_PARSED) + """
SELECT response_id, position, video_id, title AS video_title, description, channel_title
FROM items WHERE video_id IS NOT NULL"""

VIDEO_RESPONSE_ERRORS = _with(_PARSED) + """
SELECT o.keyword,
       coalesce(o.reason,
                CASE WHEN len(list_filter(coalesce(p.t.items, []), lambda x: x.id.videoId IS NOT NULL)) > 0
                     THEN 'ok' ELSE 'empty' END) AS outcome,
       count(*) AS responses
FROM outcomes o LEFT JOIN parsed p ON p.response_id = o.response_id
GROUP BY ALL"""

VIDEO_SEARCH = _with(_PARSED) + """,
picked AS (SELECT arg_max(response_id, (fetched_at, response_id)) AS response_id
           FROM parsed WHERE keyword = 'novaphone')
SELECT * FROM items WHERE response_id IN (SELECT response_id FROM picked) AND video_id IS NOT NULL"""

VIDEO_RAW_UPSERT = _with(_PARSED, _RAW) + """
SELECT * FROM raw"""

VIDEO_ETAG_VERSIONS = _with(_PARSED) + """
SELECT video_id, count(DISTINCT etag) AS versions, count(DISTINCT title) AS titles,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT response_id) AS responses
FROM items WHERE video_id IS NOT NULL GROUP BY video_id"""

_VERSIONS = """
versions AS (
  SELECT keyword, etag, video_id, title AS video_title, description, channel_title
  FROM raw WHERE video_id IS NOT NULL),
version_texts AS (SELECT video_title AS t FROM versions UNION ALL SELECT description FROM versions),
scored AS (
  SELECT v.*, s.compound_score, s.positive_score, s.negative_score
  FROM versions v LEFT JOIN text_scores s ON s.text = v.video_title)"""

_SCORED_VERSIONS = _with(_PARSED, _RAW, _VERSIONS.split("scored AS")[0].rstrip().rstrip(","),
                         scoring_ctes("version_texts", "t"),
                         "scored AS" + _VERSIONS.split("scored AS")[1])

VIDEO_SCORING_ALL = _SCORED_VERSIONS + """
SELECT * FROM scored"""

CHANNEL_SENTIMENT_PROFILE = _SCORED_VERSIONS + """
SELECT channel_title, count(DISTINCT video_id) AS videos, count(DISTINCT etag) AS versions,
       count(DISTINCT etag) FILTER (WHERE compound_score > 0) AS positive,
       count(DISTINCT etag) FILTER (WHERE compound_score < 0) AS negative,
       count(DISTINCT etag) FILTER (WHERE compound_score = 0) AS neutral,
       avg(compound_score) AS mean_compound
FROM (SELECT DISTINCT channel_title, video_id, etag, video_title, compound_score FROM scored)
GROUP BY channel_title"""

TITLE_DESCRIPTION_AGREEMENT = _SCORED_VERSIONS + """,
pol AS (
  SELECT s.keyword, s.description,
         sign(s.compound_score) AS tp, sign(d.compound_score) AS dp
  FROM scored s LEFT JOIN text_scores d ON d.text = s.description
  WHERE s.compound_score IS NOT NULL)
SELECT keyword,
       count(*) FILTER (WHERE description IS NOT NULL AND tp = dp) AS agree,
       count(*) FILTER (WHERE description IS NOT NULL AND tp <> dp) AS disagree,
       count(*) FILTER (WHERE description IS NULL) AS no_description
FROM pol GROUP BY keyword"""
