"""Reference SQL (DuckDB dialect) stating what the tweet jobs return.

Each constant is a query over the tables registered as views under their own
names. The scoring rules are restated here independently of the Spark plan: a
window ``lag`` supplies each token's predecessors instead of array indexing, and
joins replace the broadcast lookups. The tests compare the Spark jobs with these.
"""

from __future__ import annotations

# Unicode White_Space and ASCII punctuation, as in opinionlens.functions.text.
_WS = (
    "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_EDGE = "^[[:punct:]]+|[[:punct:]]+$"


def _rule_step(d: int, scale: str, prev_v: str, v: str) -> str:
    return f"""
r{d}a AS (SELECT *, ({prev_v} <> 0 AND p{d} IS NOT NULL AND NOT l{d}) AS a{d} FROM {"r" + str(d - 1) + "n" if d > 1 else "r0"}),
r{d}b AS (SELECT *, CASE WHEN a{d} AND k{d} = 'booster' THEN {prev_v} + sign({prev_v}) * (0.293::DOUBLE * {scale}::DOUBLE)
                       WHEN a{d} AND k{d} = 'dampener' THEN {prev_v} - sign({prev_v}) * (0.293::DOUBLE * {scale}::DOUBLE)
                       ELSE {prev_v} END AS b{d} FROM r{d}a),
r{d}n AS (SELECT *, CASE WHEN a{d} AND (k{d} = 'negator' OR p{d} LIKE '%n''t') THEN b{d} * (-0.74)::DOUBLE
                       ELSE b{d} END AS {v} FROM r{d}b)"""


def scoring_ctes(source: str, text_col: str) -> str:
    """CTEs ending in ``token_valences(text, position, token, valence)`` and
    ``text_scores(text, compound_score, positive_score, negative_score)`` for the
    distinct non-NULL values of ``source.text_col``."""
    return f"""
lex AS (SELECT lower(term) AS term, valence FROM lexicon WHERE NOT regexp_matches(term, '{_WS}')),
mods AS (SELECT DISTINCT ON (lower(term)) lower(term) AS term, kind FROM modifiers
         WHERE kind IN ('booster', 'dampener', 'negator', 'contrast')),
words AS (SELECT coalesce(l.term, m.term) AS term, l.valence, m.kind
          FROM lex l FULL OUTER JOIN mods m ON l.term = m.term),
texts AS (SELECT DISTINCT {text_col} AS text FROM {source} WHERE {text_col} IS NOT NULL),
pieces AS (SELECT text, list_filter(string_split_regex(text, '{_WS}+'), lambda x: x <> '') AS l FROM texts),
raw_tokens AS (SELECT text, unnest(l) AS piece, unnest(generate_series(0, len(l) - 1)) AS position
               FROM pieces),
tok AS (SELECT text, position,
               CASE WHEN length(regexp_replace(piece, '{_EDGE}', '', 'g')) <= 2 THEN piece
                    ELSE regexp_replace(piece, '{_EDGE}', '', 'g') END AS token
        FROM raw_tokens),
ctx AS (SELECT text, position, token, lower(token) AS low,
               (upper(token) = token AND lower(token) <> token) AS caps,
               bool_or(NOT (upper(token) = token AND lower(token) <> token)) OVER (PARTITION BY text) AS mixed,
               lag(lower(token), 1) OVER w AS p1, lag(lower(token), 2) OVER w AS p2,
               lag(lower(token), 3) OVER w AS p3
        FROM tok WINDOW w AS (PARTITION BY text ORDER BY position)),
looked AS (SELECT c.*, w0.valence AS lex, w0.kind AS kind,
                  w1.valence IS NOT NULL AS l1, w1.kind AS k1,
                  w2.valence IS NOT NULL AS l2, w2.kind AS k2,
                  w3.valence IS NOT NULL AS l3, w3.kind AS k3
           FROM ctx c
           LEFT JOIN words w0 ON w0.term = c.low
           LEFT JOIN words w1 ON w1.term = c.p1
           LEFT JOIN words w2 ON w2.term = c.p2
           LEFT JOIN words w3 ON w3.term = c.p3),
r0 AS (SELECT *, CASE WHEN coalesce(lex, 0) <> 0 AND caps AND mixed
                      THEN lex + sign(lex) * 0.733::DOUBLE ELSE coalesce(lex, 0)::DOUBLE END AS v0
       FROM looked),{_rule_step(1, "1.0", "v0", "v1")},{_rule_step(2, "0.95", "v1", "v2")},{_rule_step(3, "0.9", "v2", "v3")},
token_valences AS (
  SELECT text, position::INTEGER AS position, token,
         v3 * CASE WHEN c IS NULL THEN 1.0 WHEN position < c THEN 0.5 WHEN position > c THEN 1.5
                   ELSE 1.0 END + 0.0 AS valence
  FROM (SELECT *, min(CASE WHEN kind = 'contrast' THEN position END) OVER (PARTITION BY text) AS c
        FROM r3n)),
sums AS (
  SELECT text,
         list_sum(list(valence ORDER BY position)) AS total,
         list_sum(list(CASE WHEN valence > 0 THEN valence + 1 ELSE 0.0 END ORDER BY position)) AS psum,
         list_sum(list(CASE WHEN valence < 0 THEN 1 - valence ELSE 0.0 END ORDER BY position)) AS nsum,
         count(*) FILTER (WHERE valence = 0) AS z
  FROM token_valences GROUP BY text),
emph AS (
  SELECT t.text, coalesce(s.total, 0.0) AS total, coalesce(s.psum, 0.0) AS psum,
         coalesce(s.nsum, 0.0) AS nsum, coalesce(s.z, 0) AS z,
         least(length(t.text) - length(replace(t.text, '!', '')), 4) * 0.292::DOUBLE
         + CASE WHEN q IN (2, 3) THEN q * 0.18::DOUBLE WHEN q > 3 THEN 0.96::DOUBLE ELSE 0.0 END AS e
  FROM (SELECT text, length(text) - length(replace(text, '?', '')) AS q FROM texts) t
  LEFT JOIN sums s ON s.text = t.text),
adj AS (
  SELECT text,
         CASE WHEN total > 0 THEN total + e WHEN total < 0 THEN total - e ELSE 0.0 END AS s,
         psum + CASE WHEN psum > nsum THEN e ELSE 0.0 END AS p,
         nsum + CASE WHEN nsum > psum THEN e ELSE 0.0 END AS n, z
  FROM emph),
text_scores AS (
  SELECT text,
         round(s / sqrt(s * s + 15.0), 4) + 0.0 AS compound_score,
         CASE WHEN p + n + z > 0 THEN round(p / (p + n + z), 3) ELSE 0.0 END + 0.0 AS positive_score,
         CASE WHEN p + n + z > 0 THEN round(n / (p + n + z), 3) ELSE 0.0 END + 0.0 AS negative_score
  FROM adj)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in ctes if c.strip())


# The supersede order of records, NULL lowest; the columns after full_text only
# make the choice among otherwise tied records deterministic.
_TIE_BREAK = (
    'created_at DESC NULLS LAST, lang DESC NULLS LAST, retweeted DESC NULLS LAST, '
    '"user".name DESC NULLS LAST, "user".screen_name DESC NULLS LAST, '
    '"user".followers_count DESC NULLS LAST, "user".verified DESC NULLS LAST'
)
LATEST_ORDER = (
    "fetched_at DESC NULLS LAST, retweet_count DESC NULLS LAST, "
    "favorite_count DESC NULLS LAST, full_text DESC NULLS LAST, " + _TIE_BREAK
)

_CANDIDATES = f"""
candidates AS (
  SELECT * FROM tweet_archive WHERE lang = 'en'
  QUALIFY row_number() OVER (PARTITION BY keyword, id ORDER BY {LATEST_ORDER}) = 1)"""

_SCORED = """
scored AS (
  SELECT c.keyword, CAST(c.id AS VARCHAR) AS tweet_id, c.full_text, c."user".name AS "user",
         c.retweet_count, c.favorite_count, c.lang,
         CASE WHEN c.retweeted THEN 'true' WHEN NOT c.retweeted THEN 'false' END AS retweeted,
         s.compound_score, s.positive_score, s.negative_score
  FROM candidates c LEFT JOIN text_scores s ON s.text = c.full_text)"""

_SCORED_ALL = _with(_CANDIDATES, scoring_ctes("candidates", "full_text"), _SCORED)

LEXICON_LOAD = f"""
SELECT lower(term) AS term, valence FROM lexicon WHERE NOT regexp_matches(term, '{_WS}')
"""

SENTIMENT_SCORE = _with(scoring_ctes("tweet_archive", "full_text")) + """
SELECT text, compound_score, positive_score, negative_score FROM text_scores"""

TOKEN_VALENCE = _with(scoring_ctes("tweet_archive", "full_text")) + """
SELECT text, position, token, valence FROM token_valences"""

POLARITY_LABEL = _with(scoring_ctes("tweet_archive", "full_text")) + """
SELECT text, compound_score,
       CASE WHEN compound_score > 0 THEN 'positive' WHEN compound_score < 0 THEN 'negative'
            ELSE 'neutral' END AS polarity
FROM text_scores"""

SCORE_ATTACH = _with(scoring_ctes("tweet_archive", "full_text")) + """
SELECT a.*, s.compound_score, s.positive_score, s.negative_score
FROM tweet_archive a LEFT JOIN text_scores s ON s.text = a.full_text"""

TWEET_SCORING_ALL = _SCORED_ALL + """
SELECT * FROM scored"""

POLARITY_COUNTS = _SCORED_ALL + """
SELECT keyword,
       count(*) FILTER (WHERE compound_score > 0) AS positive,
       count(*) FILTER (WHERE compound_score < 0) AS negative,
       count(*) FILTER (WHERE compound_score = 0) AS neutral
FROM scored GROUP BY keyword"""

POLARITY_SHARES = _SCORED_ALL + """,
counts AS (
  SELECT keyword,
         count(*) FILTER (WHERE compound_score > 0) AS positive,
         count(*) FILTER (WHERE compound_score < 0) AS negative,
         count(*) FILTER (WHERE compound_score = 0) AS neutral
  FROM scored GROUP BY keyword),
long AS (
  SELECT keyword, 'positive' AS polarity, positive AS n, positive + negative + neutral AS total FROM counts
  UNION ALL SELECT keyword, 'negative', negative, positive + negative + neutral FROM counts
  UNION ALL SELECT keyword, 'neutral', neutral, positive + negative + neutral FROM counts)
SELECT keyword, polarity, n::BIGINT AS n, round_even(100.0 * n / total, 0)::INTEGER AS share
FROM long WHERE n > 0"""

COMPOUND_HISTOGRAM = _SCORED_ALL + """
SELECT keyword, compound_score, count(*) AS n FROM scored GROUP BY keyword, compound_score"""

POLARITY_COUNTS_FIRST_GROUP = _SCORED_ALL + """,
hist AS (SELECT keyword, compound_score, count(*) AS n FROM scored GROUP BY keyword, compound_score)
SELECT keyword,
       coalesce(arg_min(n, compound_score) FILTER (WHERE compound_score > 0), 0)::BIGINT AS positive,
       coalesce(arg_min(n, compound_score) FILTER (WHERE compound_score < 0), 0)::BIGINT AS negative,
       coalesce(sum(n) FILTER (WHERE compound_score = 0), 0)::BIGINT AS neutral
FROM hist GROUP BY keyword"""

SCORE_SCATTER = _SCORED_ALL + """
SELECT keyword, positive_score, negative_score, count(*) AS n FROM scored
WHERE positive_score IS NOT NULL AND negative_score IS NOT NULL
GROUP BY keyword, positive_score, negative_score"""

BINNED_SCORE_SCATTER = _SCORED_ALL + """
SELECT keyword,
       least(floor(round(positive_score * 1000) / 50), 19)::INTEGER AS x_bin,
       least(floor(round(negative_score * 1000) / 50), 19)::INTEGER AS y_bin,
       count(*) AS n
FROM scored WHERE positive_score IS NOT NULL AND negative_score IS NOT NULL
GROUP BY ALL"""

SCORE_PAIRS = _SCORED_ALL + """
SELECT keyword, tweet_id, positive_score, negative_score FROM scored"""


def _top(sign: str, direction: str) -> str:
    return _SCORED_ALL + f"""
SELECT keyword, rank::INTEGER AS rank, tweet_id, full_text, "user", retweet_count, favorite_count,
       compound_score
FROM (SELECT *, row_number() OVER (PARTITION BY keyword
                                   ORDER BY compound_score {direction}, CAST(tweet_id AS HUGEINT)) AS rank
      FROM scored WHERE compound_score {sign} 0)
WHERE rank <= 5"""


TOP_POSITIVE = _top(">", "DESC")
TOP_NEGATIVE = _top("<", "ASC")

TWEET_FLATTEN = """
SELECT CAST(id AS VARCHAR) AS tweet_id, full_text, "user".name AS "user", retweet_count,
       favorite_count, lang,
       CASE WHEN retweeted THEN 'true' WHEN NOT retweeted THEN 'false' END AS retweeted
FROM tweet_archive"""

TWEET_SEARCH = f"""
SELECT * FROM (
  SELECT * FROM tweet_archive WHERE keyword = 'novaphone' AND lang = 'en'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_ORDER}) = 1)
ORDER BY coalesce(retweet_count, 0) + coalesce(favorite_count, 0) DESC, id
LIMIT 10"""

TWEET_RAW_UPSERT = f"""
SELECT * FROM tweet_archive
QUALIFY row_number() OVER (PARTITION BY keyword, id ORDER BY {LATEST_ORDER}) = 1"""

TWEET_LATEST_SNAPSHOT = """
SELECT a.id, a.keywords, a.fetches, a.first_fetched_at, a.last_fetched_at,
       l.full_text, l.retweet_count, l.favorite_count
FROM (SELECT id, list_sort(list(DISTINCT keyword)) AS keywords, count(*) AS fetches,
             min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
      FROM tweet_archive GROUP BY id) a
JOIN (SELECT * FROM tweet_archive
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST,
              retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST,
              full_text DESC NULLS LAST, keyword DESC NULLS LAST) = 1) l ON l.id = a.id"""

DUPLICATE_RECORDS = """
SELECT id, keyword, fetched_at, count(*) AS copies
FROM tweet_archive
GROUP BY id, keyword, fetched_at, created_at, full_text, "user", retweet_count, favorite_count,
         lang, retweeted
HAVING count(*) >= 2"""

TWEET_VALIDATION = f"""
SELECT id, keyword, fetched_at, reasons FROM (
  SELECT id, keyword, fetched_at,
         list_filter([CASE WHEN full_text IS NULL THEN 'missing_text' END,
                      CASE WHEN full_text IS NOT NULL
                                AND regexp_replace(full_text, '{_WS}+', '', 'g') = ''
                           THEN 'empty_text' END,
                      CASE WHEN lang IS NULL THEN 'missing_lang' END], lambda x: x IS NOT NULL) AS reasons
  FROM tweet_archive)
WHERE len(reasons) > 0"""
