"""What each past request saw: every logged tweet search, answered from the records that
the archive held at its moment.

A tweet's record counts from its fetch until the next one of the same tweet. Per keyword,
requests are numbered in time order, so a record is valid for a range of request numbers.
Pairing requests with records would grow with their product. Instead every range is cut
into aligned blocks of 1, 2, 4, ... requests, at most two of each size. Each block keeps
its most popular records, and a request looks at the one block of each size it lies in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinionlens.functions.text import utc_day
from opinionlens.operators import tweets
from opinionlens.operators.scoring import Words, attach_scores
from opinionlens.plans import tweet_jobs
from opinionlens.sources import tables

_BLOCK = "struct<size: int, block: bigint>"


def number_events(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """``fetches`` and ``requests`` (both with keyword and at) together, each with
    ``number``: the requests of its keyword before it. A fetch comes before a request of
    the same time. Other columns are kept; ``is_request`` tells which is which.

    Requests are counted per day first, so a frequent keyword is spread over its days.
    """
    events = requests.withColumn("is_request", F.lit(True)).unionByName(
        fetches.withColumn("is_request", F.lit(False)), allowMissingColumns=True).withColumn("day", utc_day(F.col("at")))
    in_order = Window.partitionBy("keyword", "day").orderBy("at", "is_request", "request_id")
    counted = F.count(F.when(F.col("is_request"), 1))
    days = events.groupBy("keyword", "day").agg(counted.alias("requests"))
    earlier = Window.partitionBy("keyword").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("keyword", "day", F.coalesce(F.sum("requests").over(earlier), F.lit(0)).alias("earlier"))
    inside = counted.over(in_order) - F.col("is_request").cast("int")
    return events.withColumn("inside", inside).join(days, ["keyword", "day"]).withColumn(
        "number", F.col("earlier") + F.col("inside")).drop("day", "inside", "earlier")


def range_blocks(first: Column, end: Column) -> Column:
    """The aligned blocks that make up the numbers from ``first`` to before ``end``.

    Block b of size k holds the numbers from b * 2^k to before (b + 1) * 2^k."""
    def of_size(k: Column) -> Column:
        width = F.pow(F.lit(2.0), k).cast("bigint")
        low, high = F.ceil(first / width), F.floor(end / width)
        odd_low, odd_high = (low < high) & (low % 2 == 1), (low < high) & (high % 2 == 1)
        return F.array(F.when(odd_low, F.struct(k.alias("size"), low.alias("block"))),
                       F.when(odd_high, F.struct(k.alias("size"), (high - 1).alias("block"))))

    sizes = F.sequence(F.lit(0), F.floor(F.log2(F.greatest(end, F.lit(1)))).cast("int"))
    return F.filter(F.flatten(F.transform(sizes, of_size)), lambda b: b.isNotNull()).cast(f"array<{_BLOCK}>")


def batches_at_requests(requests: DataFrame, archive: DataFrame, n: int = 10) -> DataFrame:
    """The search batch of every request (request_id, keyword, requested_at): request_id, id
    and full_text of at most ``n`` tweets. Requests that found nothing have no rows."""
    asked = requests.select("request_id", "keyword", F.col("requested_at").alias("at"))
    records = tweets.english(archive).join(requests.select("keyword").distinct(), "keyword", "left_semi")
    # Of several records of one fetch time, only the one that supersedes the others is ever seen.
    fetched = tweets.latest(records, ["keyword", "id", "fetched_at"], tweets.RECORD_ORDER + tweets.TIE_BREAK)
    fetches = fetched.select("keyword", "id", F.col("fetched_at").alias("at"), "full_text", tweets.popularity(fetched).alias("popularity"))
    numbered = number_events(asked, fetches)

    following = F.lead("number").over(Window.partitionBy("keyword", "id").orderBy("at"))
    versions = numbered.where(~F.col("is_request")).withColumn("until", following)
    counts = asked.groupBy("keyword").agg(F.count("*").alias("requests"))
    versions = versions.join(counts, "keyword").withColumn("until", F.coalesce("until", "requests")).where("number < until")
    in_blocks = versions.select("keyword", "id", "full_text", "popularity", F.explode(range_blocks(F.col("number"), F.col("until"))).alias("b"))
    order = [F.desc("popularity"), F.asc("id")]
    best = Window.partitionBy("keyword", "size", "block").orderBy(*order)
    tops = in_blocks.select("keyword", "b.*", "id", "full_text", "popularity").withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= n).drop("rank")

    seen = numbered.where("is_request").select("request_id", "keyword", "number").join(counts, "keyword")
    sizes = F.sequence(F.lit(0), F.floor(F.log2("requests")).cast("int"))
    looks = seen.select("request_id", "keyword", "number", F.explode(sizes).alias("size")).withColumn(
        "block", F.floor(F.col("number") / F.pow(F.lit(2.0), F.col("size"))))
    met = looks.join(tops, ["keyword", "size", "block"])
    return met.withColumn("rank", F.row_number().over(Window.partitionBy("request_id").orderBy(*order))).where(
        F.col("rank") <= n).select("request_id", "id", "full_text")


def opinions_at_requests(requests: DataFrame, archive: DataFrame, words: Words, n: int = 10) -> DataFrame:
    """The opinion mix that each request's user saw; see ``request_history_report``."""
    score = F.col("compound_score")
    batches = attach_scores(batches_at_requests(requests, archive, n), words, "full_text")
    mixes = batches.groupBy("request_id").agg(
        F.count("*").alias("tweets"), F.count(F.when(score > 0, 1)).alias("positive"), F.count(F.when(score < 0, 1)).alias("negative"),
        F.count(F.when(score == 0, 1)).alias("neutral"), F.avg(score).alias("mean_compound"))
    return requests.select("request_id", "keyword", "requested_at").join(mixes, "request_id", "left").fillna(
        0, ["tweets", "positive", "negative", "neutral"])


def request_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every logged tweet request with a keyword: how many tweets its search found then,
    their polarity counts and mean score. Later fetches change nothing."""
    requests = tables.search_requests(spark, data_dir).where("source = 'twitter' AND keyword <> ''")
    return opinions_at_requests(requests, tables.tweets(spark, data_dir), tweet_jobs.words(spark, data_dir))
