"""Deletion of one author's tweets from the raw and scored stores."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinionlens.plans import stores, tweet_jobs
from opinionlens.session import new_store_dir
from opinionlens.sources import tables


class ErasureError(RuntimeError):
    """Rows that should be gone are still in a store."""


def author_tweets(archive: DataFrame, screen_name: str) -> DataFrame:
    """Ids of the tweets that any record gives to ``screen_name``, as column ``tweet_id``."""
    return archive.where(F.col("user.screen_name") == screen_name).select(F.col("id").cast("string").alias("tweet_id")).distinct()


def delete_rows(spark: SparkSession, path: str, schema: T.StructType, key: str, gone: DataFrame) -> DataFrame:
    """Delete the rows whose ``key``, as text, is in ``gone`` (tweet_id) from the store at ``path``.

    Only partitions that hold such rows are written anew; all others keep their files. A
    partition without remaining rows becomes an empty file. Returns the rows removed from
    and left in each keyword. Running it again removes nothing.
    """
    def store() -> DataFrame:
        return spark.read.schema(schema).parquet(path).withColumn("tweet_id", F.col(key).cast("string"))

    marked = store().select("keyword", "tweet_id", F.col("_metadata.file_path").alias("file")).join(
        gone.withColumn("gone", F.lit(True)), "tweet_id", "left")
    folder = F.regexp_replace("file", "/[^/]*$", "")
    counts = marked.groupBy("keyword").agg(
        F.count("gone").alias("removed"), F.count_if(F.col("gone").isNull()).alias("left"), F.min(folder).alias("folder"))
    report_path = new_store_dir(spark, "erasure") + "/counts"
    counts.write.parquet(report_path)
    counts = spark.read.parquet(report_path)

    touched = counts.where("removed > 0 AND left > 0").select("keyword")
    kept = store().join(touched, "keyword", "left_semi").join(gone, "tweet_id", "left_anti")
    stores.overwrite_partitions(kept.select(*schema.fieldNames()), path)
    # Spark replaces only partitions it has rows for, so emptied ones are written one by one.
    nothing = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != "keyword"]))
    for row in counts.where("removed > 0 AND left = 0").select("folder").toLocalIterator():
        nothing.write.mode("overwrite").parquet(unquote(row.folder))
    if not store().join(gone, "tweet_id", "left_semi").isEmpty():
        raise ErasureError(f"{path} still holds rows to be deleted")
    return counts.select("keyword", "removed", "left")


def erase_author(spark: SparkSession, archive: DataFrame, screen_name: str, root: str) -> DataFrame:
    """Erase the author from ``raw/tweets`` and ``scored/tweets`` under ``root`` and account
    for every keyword of the raw store. An unknown author removes nothing."""
    ids = author_tweets(archive, screen_name).cache()
    raw = delete_rows(spark, f"{root}/raw/tweets", tables.TWEET_ARCHIVE, "id", ids)
    scored = delete_rows(spark, f"{root}/scored/tweets", tweet_jobs.SCORED_TWEETS, "tweet_id", ids)
    ids.unpersist()
    return raw.toDF("keyword", "raw_removed", "raw_left").join(
        scored.toDF("keyword", "scored_removed", "scored_left"), "keyword", "left").fillna(0)


def author_erasure(spark: SparkSession, data_dir: str, screen_name: str = "novaphone_care", store_dir: str | None = None) -> DataFrame:
    """Build both full tweet stores, then erase ``screen_name`` from them."""
    root = store_dir or new_store_dir(spark, "author_erasure")
    tweet_jobs.tweet_raw_upsert(spark, data_dir, root)
    tweet_jobs.tweet_scoring_all(spark, data_dir, root)
    return erase_author(spark, tables.tweets(spark, data_dir), screen_name, root)
