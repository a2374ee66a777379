"""Opinion over all sources at every level, search over all tweets, and lasting changes of
opinion.

The dashboard keeps one partial result per source, keyword, language and day: exact counts,
and sketches of posts, authors and scores that can be merged. Reports at any level read
these alone, and a new day adds its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionlens.functions.text import utc_day
from opinionlens.operators import tweets
from opinionlens.operators.change_points import change_points
from opinionlens.operators.scoring import Words, attach_scores
from opinionlens.operators.search_index import build_index, search_index
from opinionlens.plans import analytics_jobs, stores, tweet_jobs, upload_jobs, video_jobs
from opinionlens.session import new_store_dir
from opinionlens.sources import tables
from opinionlens.sources import uploads as up

LEVELS = ("source", "keyword", "lang", "day")
#: Distinct counts are within 0.8% (one standard error), ranks of quantiles within about 0.3%.
DISTINCT_PRECISION, QUANTILE_SIZE = 14, 1000


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets, videos and kept upload items in one shape: source, keyword, lang, id, author,
    text and the UTC day they arrived. Equal posts of one day are one."""
    def shaped(df: DataFrame, source: str, lang, id_, author, text: str, at: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), "keyword", F.coalesce(lang, F.lit("und")).alias("lang"), id_.cast("string").alias("id"),
                         author.alias("author"), F.col(text).alias("text"), utc_day(F.col(at)).alias("day"))

    none = F.lit(None).cast("string")
    videos = video_jobs.video_response_parse(spark, data_dir).where("video_id IS NOT NULL")
    items = upload_jobs.keyword_items(up.route(tables.uploads(spark, data_dir)))
    return (
        shaped(tables.tweets(spark, data_dir), "twitter", F.col("lang"), F.col("id"), F.col("user.screen_name"), "full_text", "fetched_at")
        .unionByName(shaped(videos, "youtube", none, F.col("video_id"), F.col("channel_title"), "title", "fetched_at"))
        .unionByName(shaped(items, "upload", none, F.concat_ws("-", "upload_id", "item_no"), none, "text", "uploaded_at"))
        .distinct()
    )


def add_days(new: DataFrame, words: Words, path: str) -> None:
    """Write the partial results of the days in ``new``, which holds all posts of these days.
    Results of other days are neither read nor changed."""
    score = F.col("compound_score")
    partial = attach_scores(new, words, "text").groupBy(*LEVELS).agg(
        F.count(score).alias("scored"), F.count(F.when(score > 0, 1)).alias("positive"),
        F.count(F.when(score < 0, 1)).alias("negative"), F.count(F.when(score == 0, 1)).alias("neutral"),
        F.hll_sketch_agg(F.concat_ws("\n", "source", "id"), DISTINCT_PRECISION).alias("posts"),
        F.hll_sketch_agg(F.when(F.col("author").isNotNull(), F.concat_ws("\n", "source", "author")), DISTINCT_PRECISION).alias("authors"),
        F.kll_sketch_agg_double(score, QUANTILE_SIZE).alias("scores"))
    stores.overwrite_partitions(partial, path, ["day"])


def read_cube(spark: SparkSession, path: str) -> DataFrame:
    """All 16 levels, from the stored partial results; NULL in a level's column means all."""
    merged = spark.read.parquet(path).cube(*LEVELS).agg(
        *[F.sum(c).alias(c) for c in ("scored", "positive", "negative", "neutral")],
        F.hll_sketch_estimate(F.hll_union_agg("posts")).cast("double").alias("posts_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("authors_estimate"),
        F.kll_merge_agg_double("scores").alias("scores"))
    median = F.when(F.col("scored") > 0, F.kll_sketch_get_quantile_double("scores", F.lit(0.5)))
    return merged.withColumn("median_compound", median).drop("scores")


def opinion_cube(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The opinion dashboard over all archived tweets, videos and uploads."""
    path = (store_dir or new_store_dir(spark, "opinion_cube")) + "/cube"
    add_days(posts(spark, data_dir), tweet_jobs.words(spark, data_dir), path)
    return read_cube(spark, path)


def ranked_tweet_search(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Index the latest record of every English tweet and answer every keyword ever requested
    with the ten most relevant tweets."""
    path = (store_dir or new_store_dir(spark, "tweet_search")) + "/index/tweets"
    english = tweets.english(tables.tweets(spark, data_dir)).where("full_text IS NOT NULL")
    build_index(tweets.latest_by_id(english).select("id", F.col("full_text").alias("text")), path)
    found = search_index(spark, path, tables.search_requests(spark, data_dir).select(F.col("keyword").alias("query")))
    return found.select("query", "rank", F.col("id").alias("tweet_id"), F.col("text").alias("full_text"), "score")


def opinion_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword, the periods between lasting changes of opinion, by the day tweets were written."""
    scored = analytics_jobs.scored_with_created(spark, data_dir)
    return change_points(scored.withColumn("day", utc_day(F.col("created_at"))))
