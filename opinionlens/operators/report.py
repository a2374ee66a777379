"""Report operators over scored rows: polarity counts and shares, score
histograms and scatters, and the most positive and negative items.

Every operator takes the grouping columns as ``by`` (for example ``["keyword"]``),
so one job reports on every keyword at once instead of one request per keyword.
Aggregates are plain hash aggregates with a map-side partial step, so a keyword
holding a third of all rows costs one partial row per task; the top-k operators
rank with a window that Spark plans as a group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinionlens.operators.scoring import polarity

POLARITIES = ("positive", "negative", "neutral")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def polarity_counts(scored: DataFrame, by: Sequence[str] = ("keyword",),
                    score: str = "compound_score") -> DataFrame:
    """Positive, negative and neutral row counts per group; 0 when a class is
    absent; NULL scores count in no class."""
    s = F.col(score)
    return scored.groupBy(*by).agg(
        _count_if(s > 0).alias("positive"),
        _count_if(s < 0).alias("negative"),
        _count_if(s == 0).alias("neutral"),
    )


def polarity_shares(counts: DataFrame, by: Sequence[str] = ("keyword",)) -> DataFrame:
    """One row per group and non-empty class with its whole-number percentage
    share, rounded half to even. Shares need not total 100."""
    total = F.col("positive") + F.col("negative") + F.col("neutral")
    long = counts.select(
        *by,
        total.alias("__total"),
        F.explode(
            F.array(
                *[F.struct(F.lit(p).alias("polarity"), F.col(p).alias("n")) for p in POLARITIES]
            )
        ).alias("__c"),
    )
    return long.where(F.col("__c.n") > 0).select(
        *by,
        F.col("__c.polarity").alias("polarity"),
        F.col("__c.n").cast("bigint").alias("n"),
        F.bround(F.col("__c.n") * 100.0 / F.col("__total"), 0).cast("int").alias("share"),
    )


def compound_histogram(scored: DataFrame, by: Sequence[str] = ("keyword",),
                       score: str = "compound_score") -> DataFrame:
    """Row count per distinct score; NULL scores form one group."""
    return scored.groupBy(*by, score).agg(F.count(F.lit(1)).alias("n"))


def polarity_counts_first_group(histogram: DataFrame, by: Sequence[str] = ("keyword",),
                                score: str = "compound_score") -> DataFrame:
    """The literal counts of the original report: per sign, the size of one score
    group rather than the class total. The group taken is the one with the
    lowest score of that sign, which makes the result deterministic."""
    s = F.col(score)
    agg = histogram.groupBy(*by).agg(
        F.min_by(F.when(s > 0, F.col("n")), F.when(s > 0, s)).alias("positive"),
        F.min_by(F.when(s < 0, F.col("n")), F.when(s < 0, s)).alias("negative"),
        F.sum(F.when(s == 0, F.col("n"))).alias("neutral"),
    )
    return agg.select(
        *by,
        *[F.coalesce(F.col(p), F.lit(0)).cast("bigint").alias(p) for p in POLARITIES],
    )


def score_pairs(scored: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Each row's positive and negative score side by side, from the same row."""
    return scored.select(*keep, "positive_score", "negative_score")


def score_scatter(scored: DataFrame, by: Sequence[str] = ("keyword",)) -> DataFrame:
    """Weighted scatter points: row count per distinct (positive, negative) pair."""
    return (
        scored.where(F.col("positive_score").isNotNull() & F.col("negative_score").isNotNull())
        .groupBy(*by, "positive_score", "negative_score")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def score_bin(x: Column, width_thousandths: int = 50, bins: int = 20) -> Column:
    """Bin index of a score in [0, 1]: floor(round(1000x) / width), capped at the
    last bin so 1.0 falls in it."""
    return F.least(
        F.floor(F.round(x * 1000) / width_thousandths), F.lit(bins - 1)
    ).cast("int")


def binned_score_scatter(scored: DataFrame, by: Sequence[str] = ("keyword",)) -> DataFrame:
    """Scatter counted in fixed bins of width 0.05 on both axes."""
    return (
        scored.where(F.col("positive_score").isNotNull() & F.col("negative_score").isNotNull())
        .groupBy(
            *by,
            score_bin(F.col("positive_score")).alias("x_bin"),
            score_bin(F.col("negative_score")).alias("y_bin"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_k(scored: DataFrame, by: Sequence[str], order: Sequence[Column], k: int = 5,
          where: Column | None = None, columns: Sequence[str | Column] = ()) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with a 1-based ``rank``."""
    rows = scored if where is None else scored.where(where)
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = rows.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(*by, F.col("rank").cast("int"), *columns)


def top_positive(scored: DataFrame, by: Sequence[str], tie: Sequence[Column],
                 columns: Sequence[str | Column], k: int = 5,
                 score: str = "compound_score") -> DataFrame:
    """The ``k`` highest scores above 0 per group, ties broken by ``tie``."""
    return top_k(scored, by, [F.col(score).desc(), *tie], k, F.col(score) > 0, columns)


def top_negative(scored: DataFrame, by: Sequence[str], tie: Sequence[Column],
                 columns: Sequence[str | Column], k: int = 5,
                 score: str = "compound_score") -> DataFrame:
    """The ``k`` lowest scores below 0 per group, ties broken by ``tie``."""
    return top_k(scored, by, [F.col(score).asc(), *tie], k, F.col(score) < 0, columns)


def opinion_mix(scored: DataFrame, by: Sequence[str], score: str = "compound_score") -> DataFrame:
    """Scored rows, class counts and mean score per group."""
    s = F.col(score)
    return scored.groupBy(*by).agg(
        F.count(s).alias("scored"),
        _count_if(s > 0).alias("positive"),
        _count_if(s < 0).alias("negative"),
        _count_if(s == 0).alias("neutral"),
        F.avg(s).alias("mean_compound"),
    )


__all__ = [
    "POLARITIES", "polarity", "polarity_counts", "polarity_shares", "compound_histogram",
    "polarity_counts_first_group", "score_pairs", "score_scatter", "score_bin",
    "binned_score_scatter", "top_k", "top_positive", "top_negative", "opinion_mix",
]
