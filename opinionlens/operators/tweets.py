"""Operators over the tweet archive: latest records, flattening, search,
validation, duplicates and per-tweet snapshots.

"Latest" picks one record per key as the greatest struct of its columns, an
aggregate with a map-side partial step: a key fetched millions of times collapses
to one row per task before the shuffle, where a window would send every record
of a hot key to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinionlens.functions.text import is_blank

ARCHIVE_COLUMNS = (
    "id", "keyword", "fetched_at", "created_at", "full_text", "user",
    "retweet_count", "favorite_count", "lang", "retweeted",
)

TWEET_TABLE_COLUMNS = (
    "tweet_id", "full_text", "user", "retweet_count", "favorite_count", "lang", "retweeted",
)

# The order in which a record supersedes another of the same (keyword, id): a
# later fetch, then higher counts, then the greater text; NULL is lowest. The
# remaining columns only make the choice among full ties deterministic.
RECORD_ORDER = ("fetched_at", "retweet_count", "favorite_count", "full_text")
TIE_BREAK = ("created_at", "lang", "retweeted", "user")


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (NULL
    lowest). All columns of ``df`` are kept, in their order."""
    cols = df.columns
    # The columns outside the order follow it, so that each value is held and shuffled once.
    ranked = [c for c in order if c not in keys]
    ranked += [c for c in cols if c not in keys and c not in ranked]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*ranked)).alias("__row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in cols])


def latest_records(archive: DataFrame, keys: Sequence[str] = ("keyword", "id")) -> DataFrame:
    """The current document per (keyword, id): what the raw store holds after
    every search batch was merged."""
    return latest(archive, keys, RECORD_ORDER + TIE_BREAK)


def english(archive: DataFrame) -> DataFrame:
    """Records whose language is exactly 'en' (not 'en-gb')."""
    return archive.where(F.col("lang") == "en")


def flatten(archive: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """The seven-column tweet table: id as a decimal string, the author's display
    name, and the retweeted flag as 'true' or 'false'. ``keep`` columns go first."""
    return archive.select(
        *keep,
        F.col("id").cast("string").alias("tweet_id"),
        "full_text",
        F.col("user.name").alias("user"),
        "retweet_count",
        "favorite_count",
        "lang",
        F.col("retweeted").cast("string").alias("retweeted"),
    )


def popularity(df: DataFrame) -> Column:
    return F.coalesce(F.col("retweet_count"), F.lit(0)).cast("bigint") + F.coalesce(
        F.col("favorite_count"), F.lit(0)
    ).cast("bigint")


class KeywordError(ValueError):
    """A search keyword is NULL or empty."""


def check_keyword(keyword: str | None) -> str:
    if keyword is None or keyword == "":
        raise KeywordError("the search keyword must be a non-empty string")
    return keyword


def search(archive: DataFrame, keyword: str, n: int | None = 10) -> DataFrame:
    """Popular English tweets archived under ``keyword`` (matched exactly), one
    per id by its latest record, most popular first, ties by smaller id; at most
    ``n`` (no limit when ``n`` is None)."""
    check_keyword(keyword)
    candidates = latest_records(english(archive.where(F.col("keyword") == keyword)))
    ranked = candidates.orderBy(popularity(candidates).desc(), F.col("id").asc())
    return ranked.limit(n) if n is not None else ranked


def candidates_all_keywords(archive: DataFrame) -> DataFrame:
    """The search candidates of every keyword at once: one latest English record
    per (keyword, id)."""
    return latest_records(english(archive))


def search_all_keywords(archive: DataFrame, keywords: DataFrame, n: int = 10) -> DataFrame:
    """The search batch of every keyword in ``keywords`` (column ``keyword``) at
    once: per keyword, the ``n`` most popular candidates, ranked by a window that
    Spark limits per group before the shuffle."""
    from pyspark.sql import Window

    cand = candidates_all_keywords(archive.join(keywords.distinct(), "keyword", "left_semi"))
    w = Window.partitionBy("keyword").orderBy(popularity(cand).desc(), F.col("id").asc())
    return cand.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= n).drop(
        "__rank"
    )


def validation_reasons(archive: DataFrame) -> Column:
    """The failed checks of a record, in order: missing_text, empty_text, missing_lang."""
    return F.filter(
        F.array(
            F.when(F.col("full_text").isNull(), F.lit("missing_text")),
            F.when(F.col("full_text").isNotNull() & is_blank(F.col("full_text")), F.lit("empty_text")),
            F.when(F.col("lang").isNull(), F.lit("missing_lang")),
        ),
        lambda r: r.isNotNull(),
    )


def validate(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the archive into (passing rows, quarantined rows with reasons)."""
    checked = archive.withColumn("__reasons", validation_reasons(archive))
    passing = checked.where(F.size("__reasons") == 0).drop("__reasons")
    failing = checked.where(F.size("__reasons") > 0).select(
        "id", "keyword", "fetched_at", F.col("__reasons").alias("reasons")
    )
    return passing, failing


def duplicate_records(archive: DataFrame) -> DataFrame:
    """Records stored more than once, equal in every column (NULL equal to NULL)."""
    cols = archive.columns
    return (
        archive.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("id", "keyword", "fetched_at", "copies")
    )


def latest_snapshot(archive: DataFrame) -> DataFrame:
    """One row per tweet id across all searches: sorted distinct keywords, number
    of fetches, first and last fetch time, and the counts and text of the latest
    record."""
    order = F.struct(
        "fetched_at", "retweet_count", "favorite_count", "full_text", "keyword",
        "created_at", "lang", "retweeted", "user",
    )
    return archive.groupBy("id").agg(
        F.array_sort(F.collect_set("keyword")).alias("keywords"),
        F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by(F.struct("full_text", "retweet_count", "favorite_count"), order).alias("__l"),
    ).select(
        "id", "keywords", "fetches", "first_fetched_at", "last_fetched_at",
        F.col("__l.full_text").alias("full_text"),
        F.col("__l.retweet_count").alias("retweet_count"),
        F.col("__l.favorite_count").alias("favorite_count"),
    )


def latest_by_id(archive: DataFrame) -> DataFrame:
    """One record per tweet id over all keywords: the latest by fetch time, counts,
    text, then keyword (NULL lowest)."""
    return latest(
        archive, ["id"],
        ("fetched_at", "retweet_count", "favorite_count", "full_text", "keyword") + TIE_BREAK,
    )
