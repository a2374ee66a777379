"""What people complain about, and which complaints are spreading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinionlens.functions.text import tokens
from opinionlens.operators.tweets import popularity
from opinionlens.plans import tweet_jobs
from opinionlens.sources import tables

MICROS_PER_HOUR = 3_600_000_000


def excess_terms(scored: DataFrame, ignored: DataFrame, k: int = 10) -> DataFrame:
    """Per keyword, the ``k`` terms that occur in more negative rows than expected.

    ``scored`` has keyword, full_text and compound_score. ``ignored`` (term, lower case)
    holds words that are no topics. With N of a keyword's A rows negative, a term in t rows,
    n of them negative, has an excess of n - t N / A. Terms are ranked by n A - t N, which is
    a whole number, so close ones keep their order. Ties go to the term in code-point order.
    """
    terms = F.array_distinct(F.transform(tokens(F.col("full_text")), lambda t: F.lower(t)))
    negative = F.col("compound_score") < 0
    rows = scored.where("compound_score IS NOT NULL").select("keyword", negative.alias("is_negative"), terms.alias("terms"))
    moods = rows.groupBy("keyword").agg(F.count("*").alias("a"), F.count_if("is_negative").alias("n"))
    counts = rows.select("keyword", "is_negative", F.explode("terms").alias("term")).where("term <> ''").groupBy("keyword", "term").agg(
        F.count("*").alias("tweets"), F.count_if("is_negative").alias("negative"))
    topics = counts.join(ignored.select("term").distinct(), "term", "left_anti").join(moods, "keyword")
    lead = F.expr("CAST(negative AS DECIMAL(18, 0)) * a - CAST(tweets AS DECIMAL(18, 0)) * n")
    ranked = topics.withColumn("lead", lead).where("lead > 0").withColumn(
        "rank", F.row_number().over(Window.partitionBy("keyword").orderBy(F.desc("lead"), F.asc("term"))))
    return ranked.where(F.col("rank") <= k).select(
        "keyword", F.col("rank").cast("int").alias("rank"), "term", "tweets", "negative",
        (F.col("lead").cast("double") / F.col("a")).alias("excess"))


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword, the ten words found in negative tweets more often than its mood explains."""
    known = [t(spark, data_dir).select(F.lower("term").alias("term")) for t in (tables.lexicon, tables.modifiers)]
    return excess_terms(tweet_jobs.scored_candidates(spark, data_dir), known[0].unionByName(known[1]))


def reach_growth(archive: DataFrame) -> DataFrame:
    """Per (keyword, id) fetched at two or more times with both counts: reach (retweets and
    likes) gained from the first such fetch to the last, and the microseconds between them.

    Of several records of one time the greatest reach counts."""
    fetches = archive.where("retweet_count IS NOT NULL AND favorite_count IS NOT NULL")
    reach = popularity(fetches)
    # Earliest and latest time, each with its greatest reach.
    first = F.min(F.struct(F.unix_micros("fetched_at").alias("at"), (-reach).alias("less")))
    last = F.max(F.struct(F.unix_micros("fetched_at").alias("at"), reach.alias("reach")))
    spans = fetches.groupBy("keyword", "id").agg(first.alias("first"), last.alias("last"))
    return spans.where("last.at > first.at").select(
        "keyword", "id", (F.col("last.reach") + F.col("first.less")).alias("gained"), (F.col("last.at") - F.col("first.at")).alias("micros"))


def fastest_growing(scored: DataFrame, archive: DataFrame, k: int = 10) -> DataFrame:
    """Per keyword, the ``k`` rows of ``scored`` whose reach grows fastest; ties by smaller id."""
    grown = reach_growth(archive).where("gained > 0").withColumn("tweet_id", F.col("id").cast("string"))
    rate = F.col("gained") * F.lit(float(MICROS_PER_HOUR)) / F.col("micros")
    rows = scored.join(grown, ["keyword", "tweet_id"]).withColumn("gained_per_hour", rate)
    fastest = Window.partitionBy("keyword").orderBy(F.desc("gained_per_hour"), F.asc("id"))
    return rows.withColumn("rank", F.row_number().over(fastest)).where(F.col("rank") <= k).select(
        "keyword", F.col("rank").cast("int").alias("rank"), "tweet_id", "full_text", "compound_score", "gained", "gained_per_hour")


def spreading_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword, the ten negative tweets whose retweets and likes grow fastest between fetches."""
    return fastest_growing(tweet_jobs.scored_candidates(spark, data_dir).where("compound_score < 0"), tables.tweets(spark, data_dir))
