"""Analyses built on the scored tables: human ratings, trends over days, author,
engagement and language profiles, lexicon coverage, approximate aggregates,
keyword presence and keyword overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinionlens.functions.text import WHITESPACE_CLASS, tokens, utc_day
from opinionlens.operators import report, tweets
from opinionlens.operators.lexicon import bounded_broadcast, load_lexicon, load_modifiers
from opinionlens.operators.scoring import attach_scores, distinct_texts, polarity
from opinionlens.plans import tweet_jobs, upload_jobs, video_jobs
from opinionlens.sources import tables
from opinionlens.sources import uploads as up

LABELS = ("positive", "negative", "neutral")


# ------------------------------------------------------------------ ratings

def rating_votes(ratings: DataFrame) -> DataFrame:
    """One vote per (tweet, rater): the latest rating, ties by the greater label;
    labels trimmed of white space and lower-cased, unknown labels ignored."""
    clean = F.lower(F.regexp_replace(F.col("label"), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", ""))
    r = ratings.withColumn("label", clean).where(F.col("label").isin(*LABELS))
    return r.groupBy("tweet_id", "rater").agg(
        F.max_by("label", F.struct("rated_at", "label")).alias("label")
    )


def consensus(votes: DataFrame) -> DataFrame:
    """Per tweet: voters, the most-voted label (NULL on a tie) and its share."""
    per_label = votes.groupBy("tweet_id", "label").agg(F.count(F.lit(1)).alias("n"))
    ranked = per_label.groupBy("tweet_id").agg(
        F.sum("n").alias("raters"),
        # At most three labels per tweet, so the sorted list is bounded.
        F.sort_array(F.collect_list(F.struct("n", "label")), asc=False).alias("c"),
    )
    top, second = F.col("c")[0], F.get(F.col("c"), 1)
    tie = second.isNotNull() & (second["n"] == top["n"])
    return ranked.select(
        "tweet_id",
        F.col("raters").cast("bigint"),
        F.when(~tie, top["label"]).alias("label"),
        (top["n"] / F.col("raters")).alias("agreement"),
    )


def rating_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    return consensus(rating_votes(tables.post_ratings(spark, data_dir)))


def rater_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    votes = rating_votes(tables.post_ratings(spark, data_dir))
    cons = consensus(votes).select("tweet_id", F.col("label").alias("consensus"))
    v = votes.join(cons, "tweet_id", "left")
    on = F.col("consensus").isNotNull()
    return v.groupBy("rater").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count(F.when(on, 1)).alias("on_consensus"),
        (F.count(F.when(on & (F.col("label") == F.col("consensus")), 1))
         / F.nullif(F.count(F.when(on, 1)), F.lit(0))).alias("agreement"),
    )


def labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets with a consensus label and the text of their latest record:
    tweet_id, label, full_text, lang."""
    cons = rating_consensus(spark, data_dir).where(F.col("label").isNotNull())
    latest = tweets.latest_by_id(tables.tweets(spark, data_dir)).select(
        F.col("id").alias("tweet_id"), "full_text", "lang"
    )
    return cons.join(latest, "tweet_id")


def scorer_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled_texts(spark, data_dir)
    scored = attach_scores(lab, tweet_jobs.words(spark, data_dir), "full_text")
    predicted = F.coalesce(polarity(F.col("compound_score")), F.lit("unscored"))
    return scored.groupBy("label", predicted.alias("predicted")).agg(
        F.count(F.lit(1)).alias("tweets")
    )


# ------------------------------------------------------------------- trends

def scored_with_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every English tweet under every keyword, scored, with its created_at."""
    cand = tweets.candidates_all_keywords(tables.tweets(spark, data_dir))
    flat = tweets.flatten(cand, keep=["keyword", "created_at"])
    return attach_scores(flat, tweet_jobs.words(spark, data_dir), "full_text")


def daily_rows(scored: DataFrame) -> DataFrame:
    """Per (keyword, UTC day of creation): tweets, class counts, score sum."""
    s = F.col("compound_score")
    return scored.where(s.isNotNull() & F.col("created_at").isNotNull()).groupBy(
        "keyword", utc_day(F.col("created_at")).alias("day")
    ).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count(F.when(s > 0, 1)).alias("positive"),
        F.count(F.when(s < 0, 1)).alias("negative"),
        F.count(F.when(s == 0, 1)).alias("neutral"),
        F.sum(s).alias("sum_compound"),
    )


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    d = daily_rows(scored_with_created(spark, data_dir))
    return d.select(
        "keyword", "day", "tweets", "positive", "negative", "neutral",
        (F.col("sum_compound") / F.col("tweets")).alias("mean_compound"),
    )


def sentiment_shift_days(spark: SparkSession, data_dir: str) -> DataFrame:
    d = daily_rows(scored_with_created(spark, data_dir)).withColumn(
        "positive_share", F.col("positive") / F.col("tweets")
    )
    w = Window.partitionBy("keyword").orderBy("day")
    return d.select(
        "keyword", "day", "positive_share",
        F.lag("day").over(w).alias("previous_day"),
        (F.col("positive_share") - F.lag("positive_share").over(w)).alias("change"),
    )


def rolling_7day_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    d = daily_rows(scored_with_created(spark, data_dir)).withColumn(
        "day_no", F.unix_date("day")
    )
    w = Window.partitionBy("keyword").orderBy("day_no").rangeBetween(-6, 0)
    n7 = F.sum("tweets").over(w)
    return d.select(
        "keyword", "day",
        n7.alias("tweets_7d"),
        (F.sum("sum_compound").over(w) / n7).alias("mean_compound_7d"),
        (F.sum("positive").over(w) / n7).alias("positive_share_7d"),
    )


def late_fetch_report(spark: SparkSession, data_dir: str, hours: float = 72.0) -> DataFrame:
    a = tables.tweets(spark, data_dir)
    lag_h = (F.unix_micros("fetched_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    return a.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("created_at").isNull(), 1)).alias("no_created"),
        F.count(F.when(lag_h > hours, 1)).alias("late"),
        F.max(lag_h).alias("max_lag_hours"),
    )


# ----------------------------------------------------------------- profiles

def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = tweets.latest_records(tables.tweets(spark, data_dir))
    per = latest.groupBy("keyword", "lang").agg(F.count(F.lit(1)).alias("tweets"))
    total = F.sum("tweets").over(Window.partitionBy("keyword"))
    return per.select("keyword", "lang", "tweets", (F.col("tweets") / total).alias("share"))


def keyword_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.search_requests(spark, data_dir).groupBy("source", "keyword").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def user_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = tweets.latest_by_id(tweets.english(tables.tweets(spark, data_dir)))
    authored = latest.where(F.col("user").isNotNull()).select(
        "id", F.col("user.screen_name").alias("screen_name"), "full_text"
    )
    scored = attach_scores(authored, tweet_jobs.words(spark, data_dir), "full_text")
    s = F.col("compound_score")
    return scored.groupBy("screen_name").agg(
        F.count_distinct("id").alias("tweets"),
        F.count(s).alias("scored"),
        F.count(F.when(s > 0, 1)).alias("positive"),
        F.count(F.when(s < 0, 1)).alias("negative"),
        F.count(F.when(s == 0, 1)).alias("neutral"),
        F.avg(s).alias("mean_compound"),
    )


def engagement_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = tweet_jobs.scored_candidates(spark, data_dir).where(F.col("compound_score").isNotNull())
    w = (F.lit(1) + F.coalesce(F.col("retweet_count"), F.lit(0)).cast("bigint")
         + F.coalesce(F.col("favorite_count"), F.lit(0)).cast("bigint"))
    s = F.col("compound_score")
    return scored.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.sum(w).alias("weight_sum"),
        (F.sum(w * s) / F.sum(w)).alias("weighted_compound"),
        (F.sum(F.when(s > 0, w).otherwise(0)) / F.sum(w)).alias("positive_weight_share"),
    )


def source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The opinion mix of each keyword across tweets, videos and uploads."""
    w = tweet_jobs.words(spark, data_dir)
    tw = tweet_jobs.score_tweet_batch(
        tweets.candidates_all_keywords(tables.tweets(spark, data_dir)), w
    ).select("keyword", "compound_score", F.lit("twitter").alias("source"))
    yt = video_jobs.scored_versions(spark, data_dir, w).select(
        "keyword", "compound_score", F.lit("youtube").alias("source")
    )
    ul = upload_jobs.scored_upload_items(up.route(tables.uploads(spark, data_dir)), w).select(
        "keyword", "compound_score", F.lit("upload").alias("source")
    )
    return report.opinion_mix(tw.unionByName(yt).unionByName(ul), ["keyword", "source"])


# --------------------------------------------------------- tokens and terms

def _text_tokens(texts: DataFrame) -> DataFrame:
    """(text, pos, low) for every token of every distinct text."""
    t = distinct_texts(texts).select("text", tokens(F.col("text")).alias("toks"))
    return t.select("text", F.posexplode_outer("toks").alias("pos", "tok")).where(
        F.col("pos").isNotNull()
    ).select("text", "pos", F.lower("tok").alias("low"))


def _text_uses(scored: DataFrame, by: Column) -> DataFrame:
    """Rows per distinct text and ``by``, so that a frequent text meets its tokens once."""
    return scored.groupBy(F.col("full_text").alias("text"), by).agg(F.count(F.lit(1)).alias("uses"))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = tweet_jobs.scored_candidates(spark, data_dir).where(F.col("full_text").isNotNull())
    lex = bounded_broadcast(load_lexicon(tables.lexicon(spark, data_dir)).select(
        F.col("term").alias("low"), F.lit(1).alias("hit")
    ))
    toks = _text_tokens(scored.select(F.col("full_text").alias("text")))
    per_text = toks.join(lex, "low", "left").groupBy("text").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.count("hit").alias("n_hits")
    )
    uses = _text_uses(scored, F.col("keyword"))
    rows = uses.join(per_text, "text", "left")
    tok = F.coalesce(F.col("n_tokens"), F.lit(0)) * F.col("uses")
    hit = F.coalesce(F.col("n_hits"), F.lit(0)) * F.col("uses")
    return rows.groupBy("keyword").agg(
        F.sum(tok).cast("bigint").alias("tokens"),
        F.sum(hit).cast("bigint").alias("hits"),
        (F.sum(hit) / F.nullif(F.sum(tok), F.lit(0))).alias("coverage"),
        F.sum(F.when(hit == 0, F.col("uses")).otherwise(0)).alias("texts_without_hit"),
    )


def emoticon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    lexicon = tables.lexicon(spark, data_dir)
    emoticons = bounded_broadcast(
        lexicon.where(~F.col("term").rlike(WHITESPACE_CLASS) & F.col("term").rlike("\\p{Punct}"))
        .select(F.col("term").alias("emoticon"), F.lower("term").alias("low"))
    )
    scored = tweet_jobs.scored_candidates(spark, data_dir).where(F.col("full_text").isNotNull())
    used = _text_tokens(scored.select(F.col("full_text").alias("text"))).join(
        emoticons, "low"
    ).select("text", "emoticon").distinct()
    return _text_uses(scored, F.col("keyword")).join(used, "text").groupBy("keyword", "emoticon").agg(
        F.sum("uses").alias("tweets")
    )


def frequent_terms_by_polarity(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    scored = tweet_jobs.scored_candidates(spark, data_dir).where(F.col("compound_score").isNotNull())
    mods = bounded_broadcast(load_modifiers(tables.modifiers(spark, data_dir)).select(
        F.col("term").alias("low")
    ))
    # A text has one polarity, so its rows are counted first and its terms then carry that number.
    uses = _text_uses(scored, polarity(F.col("compound_score")).alias("polarity"))
    terms = F.array_distinct(F.transform(tokens(F.col("text")), lambda t: F.lower(t)))
    counts = uses.select("polarity", "uses", F.explode_outer(terms).alias("low")).where(
        F.col("low").isNotNull()
    ).groupBy("polarity", "low").agg(F.sum("uses").alias("tweets")).join(mods, "low", "left_anti").withColumnRenamed(
        "low", "term")
    return report.top_k(counts, ["polarity"], [F.col("tweets").desc(), F.col("term").asc()], k,
                        columns=["term", "tweets"])


# ------------------------------------------------------ approximate answers

def approx_distinct_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct screen names per keyword (relative standard error ``rsd``)."""
    a = tables.tweets(spark, data_dir)
    return a.groupBy("keyword").agg(
        F.approx_count_distinct("user.screen_name", rsd).cast("double").alias("users_estimate")
    )


def approx_compound_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of the compound score per keyword from a mergeable quantile
    sketch (rank error at most 1 / ``accuracy``)."""
    scored = tweet_jobs.scored_candidates(spark, data_dir).where(F.col("compound_score").isNotNull())
    q = F.percentile_approx("compound_score", [0.25, 0.5, 0.75], accuracy)
    return scored.groupBy("keyword").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "keyword", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
    )


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 100,
                     min_share: float = 0.005) -> DataFrame:
    """The most frequent lower-cased tokens of all archived text, at most ``k``,
    none below ``min_share`` of all tokens. Counts are exact: the per-term
    aggregate combines map-side, and the top ``k`` is taken per task first."""
    a = tables.tweets(spark, data_dir).where(F.col("full_text").isNotNull())
    toks = a.select(F.explode(tokens(F.col("full_text"))).alias("tok")).select(
        F.lower("tok").alias("term")
    )
    counts = toks.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("term")).limit(k)
    total = counts.agg(F.sum("n").alias("total"))
    return top.withColumn("__k", F.lit(1)).join(
        total.withColumn("__k", F.lit(1)), "__k"
    ).where(F.col("n") >= F.col("total") * min_share).select(
        "term", F.col("n").cast("double").alias("count_estimate")
    )


# ------------------------------------------------------ keywords and overlap

def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of keywords whose searches returned the same tweet ids.

    Ids are first reduced to distinct (keyword, id), so a tweet fetched many
    times still contributes one pair per keyword pair it was found under."""
    kid = tables.tweets(spark, data_dir).select("keyword", "id").distinct()
    sizes = kid.groupBy("keyword").agg(F.count(F.lit(1)).alias("size"))
    a = kid.select(F.col("keyword").alias("keyword_a"), "id")
    b = kid.select(F.col("keyword").alias("keyword_b"), "id")
    shared = a.join(b, "id").where(F.col("keyword_a") < F.col("keyword_b")).groupBy(
        "keyword_a", "keyword_b"
    ).agg(F.count(F.lit(1)).alias("shared"))
    sa = sizes.select(F.col("keyword").alias("keyword_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("keyword").alias("keyword_b"), F.col("size").alias("size_b"))
    return shared.join(sa, "keyword_a").join(sb, "keyword_b").select(
        "keyword_a", "keyword_b", "shared",
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("jaccard"),
    )


def keyword_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every logged request, whether its keyword finds anything (NULL when
    the keyword is rejected)."""
    req = tables.search_requests(spark, data_dir)
    valid = F.col("keyword").isNotNull() & (F.col("keyword") != "")
    tw_found = tweets.english(tables.tweets(spark, data_dir)).select("keyword").distinct().withColumn(
        "tw", F.lit(True)
    )
    responses = tables.video_responses(spark, data_dir)
    yt_found = video_jobs.search_batches(responses).select("keyword").distinct().withColumn(
        "yt", F.lit(True)
    )
    items = upload_jobs.text_items(up.route(tables.uploads(spark, data_dir)))
    upl = req.where((F.col("source") == "upload") & valid).select(
        "request_id", F.col("keyword").alias("rk"), "upload_id"
    )
    up_found = upl.join(items, "upload_id").where(F.col("text").contains(F.col("rk"))).select(
        "request_id"
    ).distinct().withColumn("ul", F.lit(True))
    joined = req.join(tw_found, "keyword", "left").join(yt_found, "keyword", "left").join(
        up_found, "request_id", "left"
    )
    found = (
        F.when(~valid | F.col("keyword").isNull(), F.lit(None).cast("boolean"))
        .when(F.col("source") == "twitter", F.coalesce("tw", F.lit(False)))
        .when(F.col("source") == "youtube", F.coalesce("yt", F.lit(False)))
        .when(F.col("source") == "upload", F.coalesce("ul", F.lit(False)))
    )
    return joined.select("request_id", "source", "keyword", found.alias("found"))



def multi_keyword_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tracked keyword against every distinct tweet text, literally and
    ignoring case."""
    from opinionlens.operators.matching import match_counts

    a = tables.tweets(spark, data_dir)
    return match_counts(a.select(F.col("full_text").alias("text")), a.select("keyword"))
