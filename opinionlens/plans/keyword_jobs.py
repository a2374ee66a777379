"""Per-keyword analysis jobs and the replay of the request log.

A keyword job searches the archive for one keyword, stops as not found before
any write when the batch is empty, merges the batch's raw documents into the raw
store, replaces only that keyword's partition of the scored store, and reports
from what the store holds. The refresh jobs do the same for every logged request
at once: because the archive does not change between requests, replaying the log
equals one set-based run over the distinct typed keywords, which is what they do
instead of one Spark job per request.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionlens.operators import report, tweets
from opinionlens.operators.scoring import SCORE_COLUMNS, attach_scores
from opinionlens.operators.tweets import check_keyword
from opinionlens.plans import stores, tweet_jobs, upload_jobs, video_jobs
from opinionlens.session import new_store_dir
from opinionlens.sources import tables
from opinionlens.sources import uploads as up


def _folder_key(keyword: str) -> str:
    """A stable folder name for a keyword's report (keywords may hold any text)."""
    return hashlib.sha1(keyword.encode("utf-8")).hexdigest()[:16]


class NotFound(LookupError):
    """The keyword's search batch is empty; nothing was written."""


def _write_report(parts: dict[str, DataFrame], root: str) -> None:
    for name, part in parts.items():
        part.write.mode("overwrite").parquet(f"{root}/{name}")


def tweet_report(stored: DataFrame) -> dict[str, DataFrame]:
    """Shares, scatter and top 5 each way for stored tweet rows, per keyword."""
    tie = [F.col("tweet_id").cast("decimal(20,0)").asc()]
    return {
        "shares": report.polarity_shares(report.polarity_counts(stored)),
        "scatter": report.score_scatter(stored),
        "top_positive": report.top_positive(stored, ["keyword"], tie, tweet_jobs.REPORT_COLUMNS),
        "top_negative": report.top_negative(stored, ["keyword"], tie, tweet_jobs.REPORT_COLUMNS),
    }


def run_tweet_keyword(spark: SparkSession, data_dir: str, keyword: str, root: str,
                      n: int = 10) -> DataFrame:
    """One tweet keyword job against the stores under ``root``; raises NotFound."""
    check_keyword(keyword)
    archive = tables.tweets(spark, data_dir)
    # The batch holds at most n rows; caching it keeps the guard, the raw merge
    # and the scoring from repeating the search.
    batch = tweets.search(archive, keyword, n).cache()
    if batch.isEmpty():
        batch.unpersist()
        raise NotFound(keyword)
    stores.upsert(spark, f"{root}/raw/tweets", batch, tables.TWEET_ARCHIVE,
                  keys=["keyword", "id"], order=tweets.RECORD_ORDER + tweets.TIE_BREAK)
    scored = tweet_jobs.score_tweet_batch(batch, tweet_jobs.words(spark, data_dir))
    stores.overwrite_partitions(scored, f"{root}/scored/tweets")
    batch.unpersist()
    stored = stores.read_store(spark, f"{root}/scored/tweets", tweet_jobs.SCORED_TWEETS, [keyword])
    _write_report(tweet_report(stored), f"{root}/report/tweets/{_folder_key(keyword)}")
    return stored


def tweet_keyword_report(spark: SparkSession, data_dir: str, keyword: str = "novaphone",
                         store_dir: str | None = None) -> DataFrame:
    """The tweet job for one keyword; an empty frame when the keyword is not found."""
    root = store_dir or new_store_dir(spark, "tweet_keyword_report")
    try:
        return run_tweet_keyword(spark, data_dir, keyword, root)
    except NotFound:
        return spark.createDataFrame([], tweet_jobs.SCORED_TWEETS)


def _typed_keywords(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    req = tables.search_requests(spark, data_dir)
    return req.where(
        (F.col("source") == source) & F.col("keyword").isNotNull() & (F.col("keyword") != "")
    ).select("keyword").distinct()


def refresh_tweet_store(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Run the tweet job for every logged tweet request at once."""
    archive = tables.tweets(spark, data_dir)
    batches = tweets.search_all_keywords(archive, _typed_keywords(spark, data_dir, "twitter"))
    batches = batches.select(*tweets.ARCHIVE_COLUMNS)
    stores.upsert(spark, f"{root}/raw/tweets", batches, tables.TWEET_ARCHIVE,
                  keys=["keyword", "id"], order=tweets.RECORD_ORDER + tweets.TIE_BREAK)
    scored = tweet_jobs.score_tweet_batch(batches, tweet_jobs.words(spark, data_dir))
    stores.overwrite_partitions(scored, f"{root}/scored/tweets")
    return stores.read_store(spark, f"{root}/scored/tweets", tweet_jobs.SCORED_TWEETS)


def scored_store_refresh(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return refresh_tweet_store(spark, data_dir, store_dir or new_store_dir(spark, "scored_refresh"))


def scored_store_read(spark: SparkSession, data_dir: str, keyword: str = "007",
                      store_dir: str | None = None) -> DataFrame:
    """Build the scored tweet store from the request log, then read back one
    keyword's partition only, with an explicit schema."""
    root = store_dir or new_store_dir(spark, "scored_read")
    refresh_tweet_store(spark, data_dir, root)
    return stores.read_store(spark, f"{root}/scored/tweets", tweet_jobs.SCORED_TWEETS, [keyword])


def run_video_keyword(spark: SparkSession, data_dir: str, keyword: str, root: str) -> DataFrame:
    """One video keyword job against the stores under ``root``; raises NotFound."""
    check_keyword(keyword)
    responses = tables.video_responses(spark, data_dir).where(F.col("keyword") == keyword)
    batch = video_jobs.search_batches(responses).cache()
    if batch.isEmpty():
        batch.unpersist()
        raise NotFound(keyword)
    video_jobs.merge_raw(spark, f"{root}/raw/videos", batch)
    scored = video_jobs.score_video_batch(batch, tweet_jobs.words(spark, data_dir))
    stores.overwrite_partitions(scored, f"{root}/scored/videos")
    batch.unpersist()
    stored = stores.read_store(spark, f"{root}/scored/videos", video_jobs.SCORED_VIDEOS, [keyword])
    _write_report(video_jobs.video_report(stored), f"{root}/report/videos/{_folder_key(keyword)}")
    return stored


def video_keyword_report(spark: SparkSession, data_dir: str, keyword: str = "novaphone",
                         store_dir: str | None = None) -> DataFrame:
    root = store_dir or new_store_dir(spark, "video_keyword_report")
    try:
        return run_video_keyword(spark, data_dir, keyword, root)
    except NotFound:
        return spark.createDataFrame([], video_jobs.SCORED_VIDEOS)


def refresh_video_store(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Run the video job for every logged video request at once."""
    responses = tables.video_responses(spark, data_dir)
    batches = video_jobs.search_batches(responses, _typed_keywords(spark, data_dir, "youtube"))
    video_jobs.merge_raw(spark, f"{root}/raw/videos", batches)
    scored = video_jobs.score_video_batch(batches, tweet_jobs.words(spark, data_dir))
    stores.overwrite_partitions(scored, f"{root}/scored/videos")
    return stores.read_store(spark, f"{root}/scored/videos", video_jobs.SCORED_VIDEOS)


def video_store_refresh(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return refresh_video_store(spark, data_dir, store_dir or new_store_dir(spark, "video_refresh"))


def _upload_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.search_requests(spark, data_dir).where("source = 'upload' AND keyword <> ''")


def append_requested_uploads(spark: SparkSession, data_dir: str, root: str) -> None:
    """Append the file of every logged upload request to the raw and text stores, before
    any keyword filter. A file that was requested twice is stored twice."""
    requested = _upload_requests(spark, data_dir).select("upload_id")
    routed = up.route(tables.uploads(spark, data_dir).join(requested, "upload_id", "left_semi"))
    names = routed.select("upload_id", "file_name").join(requested, "upload_id")
    upload_jobs.append_raw(routed, root, names)
    stores.append(upload_jobs.text_items(routed).join(requested, "upload_id"), f"{root}/text", ["format", "dataset"])


def refresh_dataset_store(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Run the upload job for every logged upload request at once; per keyword
    the dataset store keeps the latest request's upload that found it."""
    req = _upload_requests(spark, data_dir).select("request_id", "requested_at", F.col("keyword").alias("rk"), "upload_id")
    routed = up.route(tables.uploads(spark, data_dir))
    items = upload_jobs.text_items(routed)
    kept = req.join(items, "upload_id").where(F.col("text").contains(F.col("rk")))
    latest = kept.groupBy("rk").agg(
        F.max_by("request_id", F.struct("requested_at", "request_id")).alias("request_id")
    )
    chosen = kept.join(latest, ["rk", "request_id"], "left_semi")
    scored = attach_scores(chosen, tweet_jobs.words(spark, data_dir), "text").select(
        "upload_id", "item_no", "text", "compound_score", "positive_score", "negative_score",
        F.col("rk").alias("keyword"),
    )
    stores.overwrite_partitions(scored, f"{root}/scored/datasets")
    return stores.read_store(spark, f"{root}/scored/datasets", upload_jobs.SCORED_ITEMS)


def upload_dataset_store(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The dataset score store after all logged upload requests: per keyword, the scored
    items of the latest request that found it. A request without hits changes nothing."""
    root = store_dir or new_store_dir(spark, "dataset_store")
    return refresh_dataset_store(spark, data_dir, root).select(
        "keyword", "upload_id", "item_no", "text", *SCORE_COLUMNS)


def request_log_run(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replay the whole request log, keeping the raw, text and scored stores of tweets,
    videos and uploads current, and report each request's outcome: rejected (NULL or empty
    keyword), not_found, or stored."""
    from opinionlens.plans.analytics_jobs import keyword_presence

    root = store_dir or new_store_dir(spark, "request_log")
    refresh_tweet_store(spark, data_dir, root)
    refresh_video_store(spark, data_dir, root)
    refresh_dataset_store(spark, data_dir, root)
    append_requested_uploads(spark, data_dir, root)
    presence = keyword_presence(spark, data_dir)
    req = tables.search_requests(spark, data_dir).select("request_id", "requested_at", "upload_id")
    status = (
        F.when(F.col("found").isNull(), F.lit("rejected"))
        .when(F.col("found"), F.lit("stored"))
        .otherwise(F.lit("not_found"))
    )
    return presence.join(req, "request_id").select(
        "request_id", "requested_at", "source", "keyword", "upload_id", status.alias("status")
    )
