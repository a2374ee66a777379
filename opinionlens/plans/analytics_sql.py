"""Reference SQL (DuckDB dialect) stating what the analytics jobs return."""

from __future__ import annotations

from opinionlens.plans.tweet_sql import _CANDIDATES, _TIE_BREAK, _WS, _with, scoring_ctes

_SCORED_CREATED = _with(_CANDIDATES, scoring_ctes("candidates", "full_text")) + """,
scored AS (
  SELECT c.keyword, c.id, c.created_at, c.retweet_count, c.favorite_count, s.compound_score
  FROM candidates c LEFT JOIN text_scores s ON s.text = c.full_text),
daily AS (
  SELECT keyword, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS tweets,
         count(*) FILTER (WHERE compound_score > 0) AS positive,
         count(*) FILTER (WHERE compound_score < 0) AS negative,
         count(*) FILTER (WHERE compound_score = 0) AS neutral,
         sum(compound_score) AS sum_compound
  FROM scored WHERE compound_score IS NOT NULL AND created_at IS NOT NULL
  GROUP BY ALL)"""

DAILY_SENTIMENT_TREND = _SCORED_CREATED + """
SELECT keyword, day, tweets, positive, negative, neutral, sum_compound / tweets AS mean_compound
FROM daily"""

SENTIMENT_SHIFT_DAYS = _SCORED_CREATED + """
SELECT keyword, day, positive / tweets AS positive_share,
       lag(day) OVER (PARTITION BY keyword ORDER BY day) AS previous_day,
       positive / tweets - lag(positive / tweets) OVER (PARTITION BY keyword ORDER BY day) AS change
FROM daily"""

ROLLING_7DAY_SENTIMENT = _SCORED_CREATED + """
SELECT d.keyword, d.day, sum(e.tweets) AS tweets_7d,
       sum(e.sum_compound) / sum(e.tweets) AS mean_compound_7d,
       sum(e.positive) / sum(e.tweets) AS positive_share_7d
FROM daily d JOIN daily e ON e.keyword = d.keyword AND e.day BETWEEN d.day - 6 AND d.day
GROUP BY d.keyword, d.day"""

ENGAGEMENT_WEIGHTED_SENTIMENT = _SCORED_CREATED + """,
w AS (SELECT keyword, compound_score,
             1 + coalesce(retweet_count, 0) + coalesce(favorite_count, 0) AS w
      FROM scored WHERE compound_score IS NOT NULL)
SELECT keyword, count(*) AS tweets, sum(w)::BIGINT AS weight_sum,
       sum(w * compound_score) / sum(w) AS weighted_compound,
       sum(CASE WHEN compound_score > 0 THEN w ELSE 0 END) / sum(w) AS positive_weight_share
FROM w GROUP BY keyword"""

LATE_FETCH_REPORT = """
SELECT keyword, count(*) AS records, count(*) FILTER (WHERE created_at IS NULL) AS no_created,
       count(*) FILTER (WHERE epoch_us(fetched_at) - epoch_us(created_at) > 72 * 3600000000) AS late,
       max((epoch_us(fetched_at) - epoch_us(created_at)) / 3600000000.0) AS max_lag_hours
FROM tweet_archive GROUP BY keyword"""

KEYWORD_REQUEST_VOLUME = """
SELECT source, keyword, count(*) AS requests, min(requested_at) AS first_at,
       max(requested_at) AS last_at
FROM search_requests GROUP BY source, keyword"""

LANGUAGE_MIX = _with(_CANDIDATES.replace("WHERE lang = 'en'", "").replace("candidates AS", "latest AS")) + """
SELECT keyword, lang, count(*) AS tweets,
       count(*) / sum(count(*)) OVER (PARTITION BY keyword) AS share
FROM latest GROUP BY keyword, lang"""

_VOTES = f"""
votes AS (
  SELECT tweet_id, rater, arg_max(label, (rated_at, label)) AS label FROM (
    SELECT tweet_id, rater, rated_at,
           lower(regexp_replace(label, '^{_WS}+|{_WS}+$', '', 'g')) AS label
    FROM post_ratings)
  WHERE label IN ('positive', 'negative', 'neutral')
  GROUP BY tweet_id, rater),
per_label AS (SELECT tweet_id, label, count(*) AS n FROM votes GROUP BY ALL),
consensus AS (
  SELECT tweet_id, sum(n)::BIGINT AS raters,
         CASE WHEN count(*) FILTER (WHERE n = max_n) = 1 THEN arg_max(label, n) END AS label,
         max(n) / sum(n) AS agreement
  FROM (SELECT *, max(n) OVER (PARTITION BY tweet_id) AS max_n FROM per_label)
  GROUP BY tweet_id)"""

RATING_CONSENSUS = _with(_VOTES) + """
SELECT * FROM consensus"""

RATER_RELIABILITY = _with(_VOTES) + """
SELECT v.rater, count(*) AS votes, count(c.label) AS on_consensus,
       count(*) FILTER (WHERE v.label = c.label) / nullif(count(c.label), 0) AS agreement
FROM votes v LEFT JOIN consensus c ON c.tweet_id = v.tweet_id
GROUP BY v.rater"""

KEYWORD_COOCCURRENCE = """
WITH kid AS (SELECT DISTINCT keyword, id FROM tweet_archive),
sizes AS (SELECT keyword, count(*) AS size FROM kid GROUP BY keyword),
shared AS (
  SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS shared
  FROM kid a JOIN kid b ON a.id = b.id AND a.keyword < b.keyword GROUP BY ALL)
SELECT keyword_a, keyword_b, shared, shared / (sa.size + sb.size - shared) AS jaccard
FROM shared JOIN sizes sa ON sa.keyword = keyword_a JOIN sizes sb ON sb.keyword = keyword_b"""

MULTI_KEYWORD_MATCH = """
WITH kw AS (SELECT DISTINCT keyword FROM tweet_archive),
texts AS (SELECT DISTINCT full_text AS t FROM tweet_archive WHERE full_text IS NOT NULL)
SELECT keyword,
       count(t) FILTER (WHERE contains(t, keyword)) AS exact_texts,
       count(t) FILTER (WHERE contains(lower(t), lower(keyword))) AS caseless_texts
FROM kw, texts GROUP BY keyword"""

_SCORED_TWEETS = _with(_CANDIDATES, scoring_ctes("candidates", "full_text")) + """,
scored AS (
  SELECT c.keyword, c.id, c.full_text, s.compound_score
  FROM candidates c LEFT JOIN text_scores s ON s.text = c.full_text)"""

USER_SENTIMENT_PROFILE = _with(
    """latest AS (SELECT * FROM tweet_archive WHERE lang = 'en'
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST,
              retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST,
              full_text DESC NULLS LAST, keyword DESC NULLS LAST, """ + _TIE_BREAK + """) = 1)""",
    scoring_ctes("latest", "full_text"),
) + """
SELECT l."user".screen_name AS screen_name, count(DISTINCT l.id) AS tweets,
       count(s.compound_score) AS scored,
       count(*) FILTER (WHERE s.compound_score > 0) AS positive,
       count(*) FILTER (WHERE s.compound_score < 0) AS negative,
       count(*) FILTER (WHERE s.compound_score = 0) AS neutral,
       avg(s.compound_score) AS mean_compound
FROM latest l LEFT JOIN text_scores s ON s.text = l.full_text
WHERE l."user" IS NOT NULL
GROUP BY 1"""

LEXICON_COVERAGE = _SCORED_TWEETS + """,
per_text AS (
  SELECT t.text, count(tv.position) AS n_tokens, count(l.term) AS n_hits
  FROM texts t LEFT JOIN token_valences tv ON tv.text = t.text
  LEFT JOIN lex l ON l.term = lower(tv.token)
  GROUP BY t.text)
SELECT s.keyword, sum(p.n_tokens)::BIGINT AS tokens, sum(p.n_hits)::BIGINT AS hits,
       sum(p.n_hits) / nullif(sum(p.n_tokens), 0) AS coverage,
       count(*) FILTER (WHERE p.n_hits = 0) AS texts_without_hit
FROM scored s JOIN per_text p ON p.text = s.full_text
GROUP BY s.keyword"""

EMOTICON_USAGE = _SCORED_TWEETS + f""",
emoticons AS (SELECT term AS emoticon, lower(term) AS low FROM lexicon
              WHERE NOT regexp_matches(term, '{_WS}') AND regexp_matches(term, '[[:punct:]]')),
used AS (SELECT DISTINCT tv.text, e.emoticon FROM token_valences tv
         JOIN emoticons e ON e.low = lower(tv.token))
SELECT s.keyword, u.emoticon, count(*) AS tweets
FROM scored s JOIN used u ON u.text = s.full_text
GROUP BY ALL"""

FREQUENT_TERMS_BY_POLARITY = _SCORED_TWEETS + """,
terms AS (SELECT DISTINCT text, lower(token) AS term FROM token_valences
          WHERE lower(token) NOT IN (SELECT term FROM mods)),
counts AS (
  SELECT CASE WHEN s.compound_score > 0 THEN 'positive' WHEN s.compound_score < 0 THEN 'negative'
              ELSE 'neutral' END AS polarity, t.term, count(*) AS tweets
  FROM scored s JOIN terms t ON t.text = s.full_text
  WHERE s.compound_score IS NOT NULL GROUP BY ALL)
SELECT polarity, rank::INTEGER AS rank, term, tweets FROM (
  SELECT *, row_number() OVER (PARTITION BY polarity ORDER BY tweets DESC, term) AS rank FROM counts)
WHERE rank <= 20"""

SCORER_LABEL_AGREEMENT = _with(
    _VOTES,
    """latest AS (SELECT * FROM tweet_archive
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST,
              retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST,
              full_text DESC NULLS LAST, keyword DESC NULLS LAST, """ + _TIE_BREAK + """) = 1)""",
    scoring_ctes("latest", "full_text"),
) + """
SELECT c.label,
       CASE WHEN s.compound_score > 0 THEN 'positive' WHEN s.compound_score < 0 THEN 'negative'
            WHEN s.compound_score = 0 THEN 'neutral' ELSE 'unscored' END AS predicted,
       count(*) AS tweets
FROM consensus c JOIN latest l ON l.id = c.tweet_id
LEFT JOIN text_scores s ON s.text = l.full_text
WHERE c.label IS NOT NULL
GROUP BY ALL"""
