"""The sentiment word list and the modifier words, in the form scoring uses.

Both are small, fixed dimension tables. They are joined to tokens with a
broadcast hash join, but only after their row count is checked against a bound;
above it the join falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinionlens.functions.text import WHITESPACE_CLASS

# Largest word table that is broadcast to every task (rows).
MAX_BROADCAST_WORDS = 2_000_000


class LexiconError(ValueError):
    """The word list or the modifier list cannot be used for scoring."""


def _assert_no_rows(df: DataFrame, message: str) -> None:
    bad = df.limit(5).collect()
    if bad:
        raise LexiconError(f"{message}: {[tuple(r) for r in bad]}")


def load_lexicon(lexicon: DataFrame, validate: bool = True) -> DataFrame:
    """Validate the word list and return ``(term, valence)`` with lower-cased,
    single-word terms. Multi-word phrases are dropped; emoticons keep their
    punctuation (``:D`` becomes ``:d``).

    Raises ``LexiconError`` when a term or valence is NULL or two terms are equal
    ignoring case.
    """
    if validate:
        _assert_no_rows(
            lexicon.where(F.col("term").isNull() | F.col("valence").isNull()),
            "lexicon rows with a NULL term or valence",
        )
        _assert_no_rows(
            lexicon.where(F.col("term").isNotNull())
            .groupBy(F.lower("term").alias("term"))
            .count()
            .where("count > 1"),
            "lexicon terms equal ignoring case",
        )
    return lexicon.where(~F.col("term").rlike(WHITESPACE_CLASS)).select(
        F.lower("term").alias("term"), F.col("valence").cast("double").alias("valence")
    )


MODIFIER_KINDS = ("booster", "dampener", "negator", "contrast")


def load_modifiers(modifiers: DataFrame) -> DataFrame:
    """``(term, kinds)``: each lower-cased term with all its known kinds."""
    return modifiers.where(F.col("kind").isin(*MODIFIER_KINDS)).groupBy(
        F.lower("term").alias("term")
    ).agg(F.sort_array(F.collect_set("kind")).alias("kinds"))


def word_table(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """One row per known word: ``term``, its ``valence`` (NULL when it is only a
    modifier) and its modifier ``kinds`` (NULL when it is only a lexicon term)."""
    lex = load_lexicon(lexicon)
    mods = load_modifiers(modifiers)
    return lex.join(mods, "term", "full_outer").select("term", "valence", "kinds")


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_WORDS) -> DataFrame:
    """Hint ``df`` for broadcast only when its row count is within ``max_rows``.

    The count is exact; above the bound the frame is returned unhinted and Spark
    plans a shuffle join instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
