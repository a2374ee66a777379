"""Reference SQL (DuckDB dialect) stating what the history, complaint, erasure and search
jobs return. Where a job avoids pairing rows, the SQL pairs them."""

from __future__ import annotations

from opinionlens.plans.tweet_sql import _SCORED_ALL, LATEST_ORDER, _with, scoring_ctes

REQUEST_HISTORY_REPORT = _with(scoring_ctes("tweet_archive", "full_text")) + f""",
asked AS (SELECT request_id, keyword, requested_at FROM search_requests WHERE source = 'twitter' AND keyword <> ''),
held AS (
  SELECT r.request_id, a.* FROM asked r JOIN tweet_archive a ON a.keyword = r.keyword AND a.fetched_at <= r.requested_at
  WHERE a.lang = 'en' QUALIFY row_number() OVER (PARTITION BY r.request_id, a.id ORDER BY {LATEST_ORDER}) = 1),
batch AS (
  SELECT * FROM held QUALIFY row_number() OVER (PARTITION BY request_id
    ORDER BY coalesce(retweet_count, 0)::BIGINT + coalesce(favorite_count, 0)::BIGINT DESC, id) <= 10)
SELECT r.request_id, r.keyword, r.requested_at, count(b.id) AS tweets, count(*) FILTER (compound_score > 0) AS positive,
       count(*) FILTER (compound_score < 0) AS negative, count(*) FILTER (compound_score = 0) AS neutral, avg(compound_score) AS mean_compound
FROM asked r LEFT JOIN batch b USING (request_id) LEFT JOIN text_scores s ON s.text = b.full_text GROUP BY ALL"""

COMPLAINT_TERMS = _SCORED_ALL + """,
rated AS (SELECT keyword, tweet_id, full_text, compound_score < 0 AS negative FROM scored WHERE compound_score IS NOT NULL),
moods AS (SELECT keyword, count(*) AS a, count(*) FILTER (negative) AS n FROM rated GROUP BY keyword),
held AS (SELECT DISTINCT keyword, tweet_id, negative, lower(token) AS term FROM rated JOIN tok ON tok.text = full_text),
counts AS (
  SELECT keyword, term, count(*) AS tweets, count(*) FILTER (negative) AS negative FROM held
  WHERE term <> '' AND term NOT IN (SELECT lower(term) FROM lexicon UNION SELECT lower(term) FROM modifiers) GROUP BY ALL)
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY negative * a - tweets * n DESC, term)::INT AS rank,
       term, tweets, negative, (negative * a - tweets * n) / a AS excess
FROM counts JOIN moods USING (keyword) WHERE negative * a > tweets * n QUALIFY rank <= 10"""

SPREADING_COMPLAINTS = _SCORED_ALL + """,
times AS (
  SELECT keyword, CAST(id AS VARCHAR) AS tweet_id, fetched_at, max(retweet_count::BIGINT + favorite_count) AS reach
  FROM tweet_archive WHERE retweet_count IS NOT NULL AND favorite_count IS NOT NULL GROUP BY ALL),
grown AS (
  SELECT keyword, tweet_id, arg_max(reach, fetched_at) - arg_min(reach, fetched_at) AS gained,
         epoch_us(max(fetched_at)) - epoch_us(min(fetched_at)) AS micros FROM times GROUP BY ALL HAVING count(*) > 1)
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY gained * 3600000000.0::DOUBLE / micros DESC, tweet_id::BIGINT)::INT AS rank,
       tweet_id, full_text, compound_score, gained, gained * 3600000000.0::DOUBLE / micros AS gained_per_hour
FROM scored JOIN grown USING (keyword, tweet_id) WHERE compound_score < 0 AND gained > 0 QUALIFY rank <= 10"""

AUTHOR_ERASURE = """
WITH gone AS (SELECT DISTINCT id FROM tweet_archive WHERE "user".screen_name = 'novaphone_care'),
stored AS (SELECT keyword, id, bool_or(coalesce(lang = 'en', false)) AS scored FROM tweet_archive GROUP BY ALL)
SELECT keyword, count(*) FILTER (id IN (FROM gone)) AS raw_removed, count(*) FILTER (id NOT IN (FROM gone)) AS raw_left,
       count(*) FILTER (scored AND id IN (FROM gone)) AS scored_removed, count(*) FILTER (scored AND id NOT IN (FROM gone)) AS scored_left
FROM stored GROUP BY keyword"""

RANKED_TWEET_SEARCH = f"""
WITH latest AS (
  SELECT id, full_text FROM tweet_archive WHERE lang = 'en' AND full_text IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    fetched_at DESC, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, full_text DESC, keyword DESC, {LATEST_ORDER}) = 1),
docs AS (SELECT id, full_text, regexp_extract_all(lower(full_text), '[\\p{{L}}\\p{{Nd}}]+') AS terms FROM latest),
total AS (SELECT count(*) AS t, avg(len(terms)) AS m FROM docs),
held AS (SELECT id, len(terms) AS n, unnest(terms) AS term FROM docs),
counted AS (SELECT id, n, term, count(*) AS f FROM held GROUP BY ALL),
postings AS (SELECT *, count(*) OVER (PARTITION BY term) AS d FROM counted),
asked AS (SELECT query, unnest(list_distinct(regexp_extract_all(lower(query), '[\\p{{L}}\\p{{Nd}}]+'))) AS term
          FROM (SELECT DISTINCT keyword AS query FROM search_requests WHERE keyword IS NOT NULL)),
scores AS (
  SELECT query, id, round(sum(ln(1 + (t - d + 0.5::DOUBLE) / (d + 0.5::DOUBLE)) * 2.2::DOUBLE * f
           / (f + 1.2::DOUBLE * (0.25::DOUBLE + 0.75::DOUBLE * n / m))), 6) AS score
  FROM asked JOIN postings USING (term), total GROUP BY ALL)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, id)::INT AS rank, id AS tweet_id, full_text, score
FROM scores JOIN docs USING (id) QUALIFY rank <= 10"""
