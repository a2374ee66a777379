"""Jobs over the tweet archive: scoring, the raw and scored stores, and the
per-keyword report parts. Each job takes the session and the folder holding the
tables and returns a DataFrame; jobs that maintain a store write it first and
return what the store holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinionlens.operators import report, tweets
from opinionlens.operators.lexicon import load_lexicon
from opinionlens.operators.scoring import (
    SCORE_COLUMNS, Words, attach_scores, polarity, score_texts, token_valences,
)
from opinionlens.plans import stores
from opinionlens.session import new_store_dir
from opinionlens.sources import tables

SCORED_TWEETS = T.StructType(
    [
        T.StructField("keyword", T.StringType()),
        T.StructField("tweet_id", T.StringType()),
        T.StructField("full_text", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("favorite_count", T.IntegerType()),
        T.StructField("lang", T.StringType()),
        T.StructField("retweeted", T.StringType()),
        T.StructField("compound_score", T.DoubleType()),
        T.StructField("positive_score", T.DoubleType()),
        T.StructField("negative_score", T.DoubleType()),
    ]
)

REPORT_COLUMNS = ("tweet_id", "full_text", "user", "retweet_count", "favorite_count",
                  "compound_score")


_WORDS: dict[tuple[str, str], tuple[list, Words]] = {}


def words(spark: SparkSession, data_dir: str) -> Words:
    """The word table from the folder's lexicon and modifiers.

    The table is small, so it is validated, built and cached once per application and
    folder, and again when the files of either table have changed."""
    lexicon, modifiers = tables.lexicon(spark, data_dir), tables.modifiers(spark, data_dir)
    changed = [t.agg(F.max("_metadata.file_modification_time")).first()[0] for t in (lexicon, modifiers)]
    key = (spark.sparkContext.applicationId, data_dir)
    known = _WORDS.get(key)
    if known is None or known[0] != changed:
        _WORDS[key] = known = (changed, Words.from_tables(lexicon, modifiers))
    return known[1]


def lexicon_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated word list: single-word terms, lower-cased, valence unchanged."""
    return load_lexicon(tables.lexicon(spark, data_dir))


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every distinct non-NULL tweet text."""
    return score_texts(tables.tweets(spark, data_dir), words(spark, data_dir), "full_text")


def token_valence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every distinct tweet text with its final valence."""
    texts = tables.tweets(spark, data_dir).select(F.col("full_text").alias("text"))
    return token_valences(texts, words(spark, data_dir))


def score_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive row, unchanged, with the three scores of its text."""
    archive = tables.tweets(spark, data_dir)
    return attach_scores(archive, words(spark, data_dir), "full_text").select(
        *tweets.ARCHIVE_COLUMNS, *SCORE_COLUMNS
    )


def polarity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct tweet text with its compound score and polarity class."""
    return sentiment_score(spark, data_dir).select(
        "text", "compound_score", polarity(F.col("compound_score")).alias("polarity")
    )


def tweet_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive row as the seven-column tweet table."""
    return tweets.flatten(tables.tweets(spark, data_dir))


def tweet_search(spark: SparkSession, data_dir: str, keyword: str = "novaphone",
                 n: int | None = 10) -> DataFrame:
    """The archived search batch for one keyword: popular English tweets."""
    return tweets.search(tables.tweets(spark, data_dir), keyword, n).select(
        *tweets.ARCHIVE_COLUMNS
    )


def score_tweet_batch(batch: DataFrame, w: Words) -> DataFrame:
    """Flatten a batch of archive records (with ``keyword``) and score its texts:
    the scored tweet table."""
    flat = tweets.flatten(batch, keep=["keyword"])
    return attach_scores(flat, w, "full_text").select(*SCORED_TWEETS.fieldNames())


def scored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every English tweet under every keyword, scored (not written)."""
    cand = tweets.candidates_all_keywords(tables.tweets(spark, data_dir))
    return score_tweet_batch(cand, words(spark, data_dir))


def tweet_raw_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge every archived record into the raw tweet store (upsert on keyword
    and id, partitioned by keyword) and return the store."""
    path = (store_dir or new_store_dir(spark, "raw_tweets")) + "/raw/tweets"
    stores.upsert(
        spark, path, tables.tweets(spark, data_dir), tables.TWEET_ARCHIVE,
        keys=["keyword", "id"], order=tweets.RECORD_ORDER + tweets.TIE_BREAK,
    )
    return stores.read_store(spark, path, tables.TWEET_ARCHIVE)


def tweet_scoring_all(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Score every English tweet under every keyword, write the scored tweet
    store partitioned by keyword, and return the store."""
    path = (store_dir or new_store_dir(spark, "scored_tweets")) + "/scored/tweets"
    stores.overwrite_partitions(scored_candidates(spark, data_dir), path)
    return stores.read_store(spark, path, SCORED_TWEETS)


def polarity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, negative and neutral rows per keyword of every English tweet."""
    return report.polarity_counts(scored_candidates(spark, data_dir))


def polarity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-number percentage share of each non-empty class per keyword."""
    return report.polarity_shares(report.polarity_counts(scored_candidates(spark, data_dir)))


def compound_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct compound score per keyword."""
    return report.compound_histogram(scored_candidates(spark, data_dir))


def polarity_counts_first_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original report's literal counts: per sign, one score group's size."""
    return report.polarity_counts_first_group(
        report.compound_histogram(scored_candidates(spark, data_dir))
    )


def score_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted (positive, negative) points per keyword."""
    return report.score_scatter(scored_candidates(spark, data_dir))


def binned_score_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scatter counted in 0.05-wide bins per keyword."""
    return report.binned_score_scatter(scored_candidates(spark, data_dir))


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored tweet's positive and negative score from the same row."""
    return report.score_pairs(scored_candidates(spark, data_dir), ["keyword", "tweet_id"])


def _tweet_tie() -> list:
    return [F.col("tweet_id").cast("decimal(20,0)").asc()]


def top_positive(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k highest compound scores above 0 per keyword, ties by smaller id."""
    return report.top_positive(
        scored_candidates(spark, data_dir), ["keyword"], _tweet_tie(), REPORT_COLUMNS, k
    )


def top_negative(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k lowest compound scores below 0 per keyword, ties by smaller id."""
    return report.top_negative(
        scored_candidates(spark, data_dir), ["keyword"], _tweet_tie(), REPORT_COLUMNS, k
    )


def tweet_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tweet id: keywords, fetches and its latest counts and text."""
    return tweets.latest_snapshot(tables.tweets(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive records stored more than once, identical in every column."""
    return tweets.duplicate_records(tables.tweets(spark, data_dir))


def tweet_validation(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Check every archive record; write failing rows with their reasons to a
    quarantine table and return it. Passing rows go on unchanged."""
    _, failing = tweets.validate(tables.tweets(spark, data_dir))
    path = (store_dir or new_store_dir(spark, "tweet_validation")) + "/quarantine/tweets"
    failing.write.mode("append").parquet(path)
    return spark.read.schema(failing.schema).parquet(path)
