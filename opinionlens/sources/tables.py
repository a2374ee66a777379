"""Typed readers for the archive tables.

Every table is read with an explicit schema, so column types never depend on
inference, and Spark prunes columns and pushes filters into the Parquet scan.
A table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("followers_count", T.IntegerType()),
        T.StructField("verified", T.BooleanType()),
    ]
)

TWEET_ARCHIVE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("full_text", T.StringType()),
        T.StructField("user", USER_TYPE),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("favorite_count", T.IntegerType()),
        T.StructField("lang", T.StringType()),
        T.StructField("retweeted", T.BooleanType()),
    ]
)

VIDEO_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("upload_id", T.LongType()),
    ]
)

POST_RATINGS = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("rater", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

LEXICON = T.StructType(
    [T.StructField("term", T.StringType()), T.StructField("valence", T.DoubleType())]
)

MODIFIERS = T.StructType(
    [T.StructField("term", T.StringType()), T.StructField("kind", T.StringType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "tweet_archive": TWEET_ARCHIVE,
    "video_responses": VIDEO_RESPONSES,
    "uploads": UPLOADS,
    "search_requests": SEARCH_REQUESTS,
    "post_ratings": POST_RATINGS,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one archive table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweet_archive")


def video_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_responses")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploads")


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")


def post_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_ratings")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "modifiers")
