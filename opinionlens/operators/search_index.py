"""An inverted index of texts, and ranked search in it by BM25 scores.

The index is a folder of tables: ``postings`` (a row per term and text, partitioned by a
hash of the term, so that a search reads only its terms' partitions), ``terms``, ``texts``
and ``totals``. New queries never read the texts that hold none of their terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: How soon repeats of a term stop counting, and how much a text's length counts.
K1, B = 1.2, 0.75
PARTITIONS = 64
WORD = "[\\p{L}\\p{Nd}]+"


def search_terms(text: Column) -> Column:
    """Longest runs of letters and decimal digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _bucket(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(PARTITIONS)).cast("int")


def build_index(texts: DataFrame, path: str) -> None:
    """Index ``texts`` (id, text) in the new folder ``path``. Ids are unique; null texts are left out."""
    spark = texts.sparkSession
    found = texts.where("text IS NOT NULL").select("id", "text", search_terms(F.col("text")).alias("found"))
    found.select("id", "text", F.size("found").alias("n"), "found").write.parquet(f"{path}/texts")
    stored = spark.read.parquet(f"{path}/texts")
    stored.agg(F.count("*").alias("texts"), F.avg("n").alias("mean_n")).write.parquet(f"{path}/totals")
    postings = stored.select("id", "n", F.explode("found").alias("term")).groupBy("term", "id", "n").agg(F.count("*").alias("f"))
    postings.withColumn("bucket", _bucket(F.col("term"))).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{path}/postings")
    spark.read.parquet(f"{path}/postings").groupBy("bucket", "term").agg(F.count("*").alias("d")).write.parquet(f"{path}/terms")


def search_index(spark: SparkSession, path: str, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best texts of every distinct query (column ``query``): query, rank, id, text, score.

    Case, order and repeats of a query's words don't matter. Scores have 6 decimals; ties go
    to the smaller id. Queries of which no text holds a term have no rows.
    """
    asked = queries.where("query IS NOT NULL").distinct().select(
        "query", F.explode(F.array_distinct(search_terms(F.col("query")))).alias("term")).withColumn("bucket", _bucket(F.col("term")))
    totals = spark.read.parquet(f"{path}/totals").first()
    known = asked.join(spark.read.parquet(f"{path}/terms"), ["bucket", "term"])
    weight = F.log(1 + (totals.texts - F.col("d") + 0.5) / (F.col("d") + 0.5))
    met = known.select("query", "bucket", "term", weight.alias("weight")).join(
        spark.read.parquet(f"{path}/postings"), ["bucket", "term"])
    length = 1 - B + B * F.col("n") / F.lit(totals.mean_n)
    part = F.col("weight") * (K1 + 1) * F.col("f") / (F.col("f") + K1 * length)
    scores = met.groupBy("query", "id").agg(F.round(F.sum(part), 6).alias("score"))
    ranked = scores.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc("id"))))
    texts = spark.read.parquet(f"{path}/texts").select("id", "text")
    return ranked.where(F.col("rank") <= k).join(texts, "id").select("query", F.col("rank").cast("int").alias("rank"), "id", "text", "score")
