"""Jobs over the archived video search responses: parsing, search, the raw and
scored video stores, and profiles of channels and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinionlens.operators import report
from opinionlens.operators.scoring import SCORE_COLUMNS, Words, attach_scores, polarity
from opinionlens.operators.tweets import check_keyword, latest
from opinionlens.plans import stores
from opinionlens.plans.tweet_jobs import words
from opinionlens.session import new_store_dir
from opinionlens.sources import tables, videos

_S, _L = T.StringType(), T.LongType()

RAW_VIDEOS = T.StructType(
    [
        T.StructField("keyword", _S),
        T.StructField("etag", _S),
        T.StructField("response_id", _L),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("video_id", _S),
        T.StructField("title", _S),
        T.StructField("description", _S),
        T.StructField("channel_title", _S),
        # Place in its response; kept so later merges can break ties by it.
        T.StructField("position", T.IntegerType()),
    ]
)
RAW_VIDEO_COLUMNS = RAW_VIDEOS.fieldNames()[:-1]

SCORED_VIDEOS = T.StructType(
    [
        T.StructField("keyword", _S),
        T.StructField("position", T.IntegerType()),
        T.StructField("video_id", _S),
        T.StructField("video_title", _S),
        T.StructField("description", _S),
        T.StructField("channel_title", _S),
        T.StructField("compound_score", T.DoubleType()),
        T.StructField("positive_score", T.DoubleType()),
        T.StructField("negative_score", T.DoubleType()),
    ]
)

# Which copy of an item the raw store keeps per (keyword, etag): the one from the
# latest fetch, then the greater response id, then the earlier place.
_RAW_ORDER = ("fetched_at", "response_id", "neg_position")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.video_responses(spark, data_dir)


def video_response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of every usable response, with failed responses written to a
    quarantine table."""
    responses = _responses(spark, data_dir)
    path = new_store_dir(spark, "video_quarantine") + "/quarantine/videos"
    videos.quarantine(responses).write.mode("append").parquet(path)
    return videos.parse_items(responses).select(*videos.ITEM_COLUMNS)


def video_response_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts of every archived search per keyword."""
    outcome = videos.with_outcome(_responses(spark, data_dir))
    has_video = F.exists(
        F.coalesce(F.col("parsed.items"), F.array()), lambda it: videos.item_text(it, "$.id.videoId").isNotNull()
    )
    kind = F.coalesce(F.col("reason"), F.when(has_video, F.lit("ok")).otherwise(F.lit("empty")))
    return outcome.groupBy("keyword", kind.alias("outcome")).agg(
        F.count(F.lit(1)).alias("responses")
    )


def video_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-column video table, one row per item with a video id."""
    it = videos.parse_items(_responses(spark, data_dir)).where(F.col("video_id").isNotNull())
    return it.select(
        "response_id", "position", "video_id", F.col("title").alias("video_title"),
        "description", "channel_title",
    )


def latest_usable_responses(responses: DataFrame) -> DataFrame:
    """Per keyword, the usable response with the greatest fetch time (ties by the
    greater response id): ``keyword, response_id``."""
    ok = videos.usable(responses).select("keyword", "response_id", "fetched_at")
    return ok.groupBy("keyword").agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id")
    )


def search_batches(responses: DataFrame, keywords: DataFrame | None = None) -> DataFrame:
    """The search batch of every keyword (or of those in ``keywords``): the video
    items of its latest usable response, in array order."""
    if keywords is not None:
        responses = responses.join(keywords.select("keyword").distinct(), "keyword", "left_semi")
    picked = latest_usable_responses(responses)
    chosen = responses.join(picked, ["keyword", "response_id"], "left_semi")
    return videos.parse_items(chosen).where(F.col("video_id").isNotNull())


def video_search(spark: SparkSession, data_dir: str, keyword: str = "novaphone") -> DataFrame:
    """The archived results page for one keyword: its latest usable response."""
    check_keyword(keyword)
    responses = _responses(spark, data_dir).where(F.col("keyword") == keyword)
    return search_batches(responses).select(*videos.ITEM_COLUMNS)


def _raw_rows(it: DataFrame) -> DataFrame:
    return it.where(F.col("etag").isNotNull()).select(
        "keyword", "etag", "response_id", "fetched_at", "video_id", "title", "description",
        "channel_title", "position",
    )


def merge_raw(spark: SparkSession, path: str, it: DataFrame) -> None:
    rows = _raw_rows(it).withColumn("neg_position", -F.col("position"))
    schema = T.StructType(RAW_VIDEOS.fields + [T.StructField("neg_position", T.IntegerType())])
    stores.upsert(spark, path, rows, schema, keys=["keyword", "etag"], order=_RAW_ORDER)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(RAW_VIDEOS.fields + [T.StructField("neg_position", T.IntegerType())])
    return stores.read_store(spark, path, schema)


def video_raw_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge every archived item into the raw video store (upsert on keyword and
    etag, partitioned by keyword); failed responses go to quarantine."""
    responses = _responses(spark, data_dir)
    root = store_dir or new_store_dir(spark, "raw_videos")
    videos.quarantine(responses).write.mode("append").parquet(root + "/quarantine/videos")
    merge_raw(spark, root + "/raw/videos", videos.parse_items(responses))
    return read_raw(spark, root + "/raw/videos").select(*RAW_VIDEO_COLUMNS)


def raw_video_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw video store's content, computed without writing: one row per
    (keyword, etag)."""
    it = videos.parse_items(_responses(spark, data_dir))
    return latest(_raw_rows(it).withColumn("neg_position", -F.col("position")),
                  ["keyword", "etag"], _RAW_ORDER).select(*RAW_VIDEO_COLUMNS)


def scored_versions(spark: SparkSession, data_dir: str, w: Words | None = None) -> DataFrame:
    rows = raw_video_rows(spark, data_dir).where(F.col("video_id").isNotNull()).select(
        "keyword", "etag", "video_id", F.col("title").alias("video_title"), "description",
        "channel_title",
    )
    return attach_scores(rows, w or words(spark, data_dir), "video_title")


def video_scoring_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video version ever fetched, under every keyword, with title scores."""
    return scored_versions(spark, data_dir).select(
        "keyword", "etag", "video_id", "video_title", "description", "channel_title",
        *SCORE_COLUMNS,
    )


def video_etag_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video id: versions (etags), titles, first and last sighting, responses."""
    it = videos.parse_items(_responses(spark, data_dir)).where(F.col("video_id").isNotNull())
    return it.groupBy("video_id").agg(
        F.count_distinct("etag").alias("versions"),
        F.count_distinct("title").alias("titles"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_distinct("response_id").alias("responses"),
    )


def channel_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: videos, versions, polarity counts of versions and mean title score."""
    scored = video_scoring_all(spark, data_dir)
    versions = scored.select(
        "channel_title", "video_id", "etag", "video_title", "compound_score"
    ).distinct()
    c = F.col("compound_score")
    return versions.groupBy("channel_title").agg(
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct("etag").alias("versions"),
        F.count_distinct(F.when(c > 0, F.col("etag"))).alias("positive"),
        F.count_distinct(F.when(c < 0, F.col("etag"))).alias("negative"),
        F.count_distinct(F.when(c == 0, F.col("etag"))).alias("neutral"),
        F.avg(c).alias("mean_compound"),
    )


def title_description_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword: how often the description's polarity equals the title's."""
    w = words(spark, data_dir)
    scored = scored_versions(spark, data_dir, w).where(F.col("compound_score").isNotNull())
    both = attach_scores(scored, w, "description", prefix="description_")
    title_p = polarity(F.col("compound_score"))
    desc_p = polarity(F.col("description_compound_score"))
    has_desc = F.col("description").isNotNull()
    return both.groupBy("keyword").agg(
        F.count(F.when(has_desc & (title_p == desc_p), 1)).alias("agree"),
        F.count(F.when(has_desc & (title_p != desc_p), 1)).alias("disagree"),
        F.count(F.when(~has_desc, 1)).alias("no_description"),
    )


def score_video_batch(batch: DataFrame, w: Words) -> DataFrame:
    """Scored video rows of a search batch (with ``keyword``)."""
    rows = batch.select(
        "keyword", "position", "video_id", F.col("title").alias("video_title"), "description",
        "channel_title",
    )
    return attach_scores(rows, w, "video_title").select(*SCORED_VIDEOS.fieldNames())


def video_report(scored: DataFrame) -> dict[str, DataFrame]:
    """The report parts for stored video rows: shares, scatter, top 5 each way."""
    tie = [F.col("position").asc()]
    shown = ["position", "video_title", "channel_title", "description", "compound_score"]
    return {
        "shares": report.polarity_shares(report.polarity_counts(scored)),
        "scatter": report.score_scatter(scored),
        "top_positive": report.top_positive(scored, ["keyword"], tie, shown),
        "top_negative": report.top_negative(scored, ["keyword"], tie, shown),
    }
