"""Learn from a text which words with a period are abbreviations.

The method is the type-based part of Kiss and Strunk, "Unsupervised Multilingual Sentence
Boundary Detection" (2006): an abbreviation is a short word that hardly occurs without its
period. A log-likelihood ratio tells how much better a word and its period are explained
as one unit than as a word at a sentence's end. Length, periods inside the word, and
occurrences without the period then weigh the ratio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinionlens.functions.text import split_whitespace

#: Chance of the period after an abbreviation, and the least weighed ratio of one.
PERIOD_CHANCE = 0.99
LEAST_SCORE = 0.3

#: The first run of letters and periods in a token.
_WORD = "\\p{L}[\\p{L}.]*"


def word_periods(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Per lower-cased word: how often it occurs with exactly one period behind it
    (``dotted``) and otherwise (``bare``). An ellipsis is no period."""
    token = texts.select(F.explode(split_whitespace(F.col(text_col))).alias("token"))
    word = token.select(F.lower(F.regexp_extract("token", _WORD, 0)).alias("word")).where("word <> ''")
    stem = F.rtrim(F.col("word"), F.lit("."))
    dots = F.char_length("word") - F.char_length(stem)
    return word.groupBy(stem.alias("word")).agg(
        F.count(F.when(dots == 1, 1)).alias("dotted"), F.count(F.when(dots != 1, 1)).alias("bare"))


def score_abbreviations(counts: DataFrame) -> DataFrame:
    """Words seen with a period, as written with it, and how abbreviation-like each is."""
    dotted, bare = counts.agg(F.sum("dotted"), F.sum("bare")).first()
    seen = counts.where("dotted > 0")
    # Where every word has a period, periods tell nothing.
    chance = F.lit(min(PERIOD_CHANCE, dotted / (dotted + bare)) if dotted else PERIOD_CHANCE)
    ratio = 2 * (F.col("dotted") * (F.log(F.lit(PERIOD_CHANCE)) - F.log(chance))
                 + F.col("bare") * (F.log(F.lit(1 - PERIOD_CHANCE)) - F.log(1 - chance)))
    inside = F.char_length("word") - F.char_length(F.replace("word", F.lit("."), F.lit("")))
    letters = F.char_length("word") - inside
    score = ratio * F.exp(-letters) * (inside + 1) * F.pow(letters.cast("double"), -F.col("bare"))
    return seen.select(F.concat("word", F.lit(".")).alias("word"), "dotted", "bare", score.alias("score"))


def learn_abbreviations(texts: DataFrame, text_col: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """The abbreviations of ``texts``: word (lower case, with its period), dotted, bare, score."""
    return score_abbreviations(word_periods(texts, text_col)).where(F.col("score") >= least_score)
