"""Match many keywords against many texts at once, without pairing every keyword
with every text.

Each keyword is looked up by its first characters among the short character runs of a
text. The few keywords that meet a text this way are then compared with it in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of a keyword that it is looked up by; shorter keywords use all they have.
ANCHOR_LENGTH = 3


def _folded(text: Column) -> Column:
    """Lower case, with one form of the Greek sigma, whose lower case depends on its place."""
    return F.translate(F.lower(text), "ς", "σ")


def _runs(text: Column, length: int) -> Column:
    """All runs of ``length`` characters, overlapping ones included."""
    if length == 0:
        return F.array(F.lit(""))
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)


def match_counts(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per keyword: distinct texts containing it literally (case-sensitive), and
    ignoring case. ``texts`` has a ``text`` column and ``keywords`` a ``keyword``
    column; NULLs are ignored, every other keyword gets a row, and the empty keyword
    is in every text."""
    kw = keywords.select("keyword").where(F.col("keyword").isNotNull()).distinct()
    anchored = kw.select("keyword", F.substring(_folded(F.col("keyword")), 1, ANCHOR_LENGTH).alias("anchor"))
    # At most ANCHOR_LENGTH + 1 different lengths.
    lengths = sorted(r[0] for r in anchored.select(F.char_length("anchor")).distinct().collect())
    if not lengths:
        return kw.select("keyword", F.lit(0).cast("bigint").alias("exact_texts"),
                         F.lit(0).cast("bigint").alias("caseless_texts"))
    distinct = texts.select("text").where(F.col("text").isNotNull()).distinct()
    runs = distinct.select("text", _folded(F.col("text")).alias("folded")).select(
        "text", F.explode(F.array_distinct(F.concat(*[_runs(F.col("folded"), n) for n in lengths]))).alias("anchor")
    )
    # A text holds an anchor once and a keyword has one anchor, so each pair is met once.
    exact = F.contains(F.col("text"), F.col("keyword"))
    caseless = exact | F.contains(F.lower("text"), F.lower("keyword"))
    found = runs.join(anchored, "anchor").groupBy("keyword").agg(
        F.count_if(exact).alias("exact_texts"), F.count_if(caseless).alias("caseless_texts")
    )
    return kw.join(found, "keyword", "left").select(
        "keyword",
        F.coalesce(F.col("exact_texts"), F.lit(0)).alias("exact_texts"),
        F.coalesce(F.col("caseless_texts"), F.lit(0)).alias("caseless_texts"),
    )
