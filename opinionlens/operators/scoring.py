"""Lexicon-and-rules sentiment scoring as a Spark job.

The method follows Hutto and Gilbert's rule-based valence model (ICWSM 2014):
each token takes the valence of its lexicon entry; an all-caps token, a booster,
a dampener or a negator among the three preceding tokens, and the position
relative to the first contrast word ("but") change it; exclamation and question
marks add emphasis; the sum is normalised into a compound score in (-1, 1), and
the positive and negative shares of the text are reported beside it.

Plan, chosen so the work scales with the data and nothing is collected:

1. Distinct non-NULL texts (one shuffle; the partial aggregate removes repeats
   map-side, so a text held by a third of all rows costs one row per task).
2. Per text, an array of tokens with each token's three predecessors and the place of
   the first contrast word, built by higher-order array functions; exploded to token
   rows, which carry the text's digest instead of the text.
3. A broadcast hash join with the size-checked word table keeps only the tokens
   that are lexicon hits (a small fraction of all tokens).
4. Three more broadcast lookups classify the predecessors of each hit.
5. The hits are added up per digest by a plain hash aggregate. A text's hits come from
   one task in token order, so they are added in that order.
6. Rows meet the scores by digest. Texts with no hit score 0, 0, 0; NULL text scores NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinionlens.functions.text import count_char, is_all_caps, tokens
from opinionlens.operators.lexicon import bounded_broadcast, word_table

# Rule constants of the valence model.
CAPS_INCREMENT = 0.733
BOOSTER_INCREMENT = 0.293
DISTANCE_SCALE = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
EXCLAMATION_INCREMENT = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_INCREMENT = 0.18
MANY_QUESTIONS_INCREMENT = 0.96
NORMALIZATION_ALPHA = 15.0

WORD_PARTITIONS = 4

SCORE_COLUMNS = ("compound_score", "positive_score", "negative_score")


@dataclass(frozen=True)
class Words:
    """The word table, hinted for broadcast when its size allows."""

    table: DataFrame

    @classmethod
    def from_tables(cls, lexicon: DataFrame, modifiers: DataFrame) -> "Words":
        # The table is small and used by several lookups in one plan: keep one
        # cached copy, so each lookup broadcasts the same, already computed rows, in
        # few partitions, since every lookup reads them all.
        table = word_table(lexicon, modifiers).repartition(WORD_PARTITIONS, "term").cache()
        return cls(bounded_broadcast(table))


def distinct_texts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct non-NULL values of ``text_col``, as a column ``text``."""
    return df.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull()).distinct()


def text_digest(text: Column) -> Column:
    """SHA-256 of ``text``: stands for it in shuffles and joins, however long it is."""
    return F.unhex(F.sha2(text, 256))


def _token_rows(texts: DataFrame, words: Words, key: Column) -> DataFrame:
    """One row per token of each text with its context, in token order; ``key`` names the text."""
    # Contrast words are a handful: as one array beside every text, they show the
    # first one's place without sorting or grouping the token rows.
    contrast = words.table.where(F.array_contains("kinds", "contrast")).agg(
        F.collect_list("term").alias("contrast"))
    with_tokens = texts.select(key.alias("key"), "text", tokens(F.col("text")).alias("toks")).crossJoin(
        F.broadcast(contrast))
    ctx = F.transform(
        "toks",
        lambda x, i: F.struct(
            x.alias("token"),
            F.lower(x).alias("low"),
            is_all_caps(x).alias("caps"),
            F.lower(F.get("toks", i - 1)).alias("prev1"),
            F.lower(F.get("toks", i - 2)).alias("prev2"),
            F.lower(F.get("toks", i - 3)).alias("prev3"),
        ),
    )
    first_contrast = F.array_min(
        F.transform("toks", lambda x, i: F.when(F.array_contains("contrast", F.lower(x)), i)))
    # Per-text values are computed before the explode, so they are evaluated once
    # per text and the token array is not copied into every token row.
    per_text = with_tokens.select(
        "key",
        F.size("toks").alias("n_tokens"),
        F.exists("toks", lambda x: ~is_all_caps(x)).alias("mixed_case"),
        _emphasis(count_char(F.col("text"), "!"), count_char(F.col("text"), "?")).alias("emphasis"),
        first_contrast.alias("first_contrast"),
        ctx.alias("ctx"),
    )
    # posexplode_outer, then dropping the NULL row of token-less texts: a plain
    # posexplode makes the optimizer infer a size(ctx) > 0 filter and push it
    # below the distinct, which would rebuild the token array once per element.
    per_text_columns = ("key", "n_tokens", "mixed_case", "emphasis", "first_contrast")
    return per_text.select(*per_text_columns, F.posexplode_outer("ctx").alias("pos", "tok")).where(
        F.col("pos").isNotNull()
    ).select(
        *per_text_columns, "pos",
        F.col("tok.token").alias("token"),
        F.col("tok.low").alias("low"),
        F.col("tok.caps").alias("caps"),
        F.col("tok.prev1").alias("prev1"),
        F.col("tok.prev2").alias("prev2"),
        F.col("tok.prev3").alias("prev3"),
    )


def _lookup(df: DataFrame, words: Words, key: str, name: str, how: str) -> DataFrame:
    """Join the word table on ``key``. Every lookup joins the same plan, so Spark
    broadcasts it once and reuses the exchange."""
    w = words.table.alias(name)
    return df.alias("src").join(w, F.col(f"src.{key}") == F.col(f"{name}.term"), how)


def _lookup_self(df: DataFrame, words: Words, how: str) -> DataFrame:
    cols = df.columns
    joined = _lookup(df, words, "low", "w0", how)
    return joined.select(
        *[F.col(f"src.{c}") for c in cols],
        F.col("w0.valence").alias("lex"),
        F.col("w0.kinds").alias("kinds"),
    )


def _lookup_predecessors(df: DataFrame, words: Words) -> DataFrame:
    for d in (1, 2, 3):
        cols = df.columns
        joined = _lookup(df, words, f"prev{d}", f"w{d}", "left")
        df = joined.select(
            *[F.col(f"src.{c}") for c in cols],
            F.col(f"w{d}.valence").isNotNull().alias(f"p{d}_lex"),
            F.col(f"w{d}.kinds").alias(f"p{d}_kinds"),
        )
    return df


def _rule_valence(df: DataFrame) -> Column:
    """Valence of a token after the case and modifier rules (before contrast).

    The three predecessors are visited nearest first by an array ``aggregate``,
    so the expression stays the same size whatever the number of rules."""
    lex = F.coalesce(F.col("lex"), F.lit(0.0))
    start = F.when(
        (lex != 0) & F.col("caps") & F.col("mixed_case"), lex + F.signum(lex) * CAPS_INCREMENT
    ).otherwise(lex)
    predecessors = F.array(
        *[
            F.struct(
                F.col(f"prev{d}").alias("prev"),
                F.coalesce(F.col(f"p{d}_lex"), F.lit(False)).alias("lex"),
                F.col(f"p{d}_kinds").alias("kinds"),
                F.lit(BOOSTER_INCREMENT * scale).alias("step"),
            )
            for d, scale in zip((1, 2, 3), DISTANCE_SCALE)
        ]
    )

    def visit(v: Column, p: Column) -> Column:
        applies = (v != 0) & p["prev"].isNotNull() & ~p["lex"]
        shifted = (
            F.when(applies & F.array_contains(p["kinds"], "booster"), v + F.signum(v) * p["step"])
            .when(applies & F.array_contains(p["kinds"], "dampener"), v - F.signum(v) * p["step"])
            .otherwise(v)
        )
        negated = applies & (F.array_contains(p["kinds"], "negator") | p["prev"].endswith("n't"))
        return F.when(F.coalesce(negated, F.lit(False)), shifted * NEGATION_FACTOR).otherwise(
            shifted
        )

    return F.aggregate(predecessors, start, visit)


def _valence(df: DataFrame) -> Column:
    """Final valence of a token: after the case and modifier rules, by its side of the
    text's first contrast word."""
    pos, first = F.col("pos"), F.col("first_contrast")
    factor = F.when(pos < first, F.lit(BEFORE_CONTRAST)).when(pos > first, F.lit(AFTER_CONTRAST)).otherwise(F.lit(1.0))
    return _rule_valence(df) * factor


def token_valences(texts: DataFrame, words: Words) -> DataFrame:
    """Every token of every distinct text with its final valence.

    Columns: text, position, token, valence. ``texts`` holds a column ``text``.
    """
    rows = _token_rows(distinct_texts(texts), words, F.col("text"))
    rows = _lookup_predecessors(_lookup_self(rows, words, "left"), words)
    return rows.select(
        F.col("key").alias("text"),
        F.col("pos").cast("int").alias("position"),
        "token",
        (_valence(rows) + F.lit(0.0)).alias("valence"),
    )


def _emphasis(n_bang: Column, n_question: Column) -> Column:
    bangs = F.least(n_bang, F.lit(MAX_EXCLAMATIONS)) * EXCLAMATION_INCREMENT
    questions = (
        F.when(n_question.isin(2, 3), n_question * QUESTION_INCREMENT)
        .when(n_question > 3, F.lit(MANY_QUESTIONS_INCREMENT))
        .otherwise(F.lit(0.0))
    )
    return bangs + questions


def _nonzero_scores(distinct: DataFrame, words: Words) -> DataFrame:
    """``digest`` and scores of the texts with a lexicon hit."""
    rows = _lookup_self(_token_rows(distinct, words, text_digest(F.col("text"))), words, "inner").where(
        F.col("lex").isNotNull())
    rows = _lookup_predecessors(rows, words)
    v = F.col("v")
    sums = rows.select("key", "n_tokens", "emphasis", _valence(rows).alias("v")).where(v != 0).groupBy(
        "key", "n_tokens", "emphasis"
    ).agg(
        F.sum(v).alias("total"),
        F.sum(F.when(v > 0, v + 1).otherwise(0.0)).alias("pos_sum"),
        F.sum(F.when(v < 0, 1 - v).otherwise(0.0)).alias("neg_sum"),
        (F.col("n_tokens") - F.count(v)).alias("neutral"),
    )
    e = F.col("emphasis")
    total, pos_sum, neg_sum = F.col("total"), F.col("pos_sum"), F.col("neg_sum")
    adjusted = sums.select(
        "key",
        F.when(total > 0, total + e).when(total < 0, total - e).otherwise(0.0).alias("s"),
        (pos_sum + F.when(pos_sum > neg_sum, e).otherwise(0.0)).alias("p"),
        (neg_sum + F.when(neg_sum > pos_sum, e).otherwise(0.0)).alias("n"),
        "neutral",
    )
    s, p, n = F.col("s"), F.col("p"), F.col("n")
    denom = p + n + F.col("neutral")
    return adjusted.select(
        F.col("key").alias("digest"),
        (F.round(s / F.sqrt(s * s + NORMALIZATION_ALPHA), 4) + 0.0).alias("compound_score"),
        (F.when(denom > 0, F.round(p / denom, 3)).otherwise(0.0) + 0.0).alias("positive_score"),
        (F.when(denom > 0, F.round(n / denom, 3)).otherwise(0.0) + 0.0).alias("negative_score"),
    )


def score_texts(texts: DataFrame, words: Words, text_col: str = "text") -> DataFrame:
    """Scores of every distinct non-NULL value of ``text_col``.

    Returns ``text, compound_score, positive_score, negative_score``; texts with
    no lexicon hit (including empty text) score 0 on all three.
    """
    return attach_scores(distinct_texts(texts, text_col), words, "text")


def _join_on_text(df: DataFrame, scores: DataFrame, text_col: str) -> DataFrame:
    """Left join of the rows to the scores of their text (column ``digest`` of ``scores``).

    The join has a hash of the digest as a second key. The scores are partitioned by digest
    alone, so Spark shuffles both sides anew, and adaptive execution can then split the
    rows of a very frequent text over several tasks. Rows without a text, which match
    nothing, are spread by the hash of their other columns.
    """
    others = [F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, T.AtomicType)]
    digest = F.col("__text_digest")
    rows = df.withColumn("__text_digest", text_digest(F.col(text_col))).withColumn(
        "__text_hash", F.when(digest.isNull(), F.xxhash64(*others)).otherwise(F.xxhash64(digest)))
    found = scores.withColumnRenamed("digest", "__scored_digest").withColumn(
        "__scored_hash", F.xxhash64("__scored_digest"))
    return rows.join(
        found,
        (F.col("__text_hash") == F.col("__scored_hash")) & (F.col("__text_digest") == F.col("__scored_digest")),
        "left",
    ).drop("__text_hash", "__text_digest", "__scored_hash", "__scored_digest")


def attach_scores(
    df: DataFrame,
    words: Words,
    text_col: str,
    prefix: str = "",
) -> DataFrame:
    """Add the three scores of ``text_col`` to every row of ``df``, keeping all
    rows and columns. Each distinct text is scored once; NULL text gets NULL
    scores. ``prefix`` is put before the score column names."""
    names = [prefix + c for c in SCORE_COLUMNS]
    scores = _nonzero_scores(distinct_texts(df, text_col), words).toDF("digest", *names)
    return _join_on_text(df, scores, text_col).withColumns({
        c: F.when(F.col(text_col).isNotNull(), F.coalesce(F.col(c), F.lit(0.0))) for c in names
    })


def polarity(score: Column) -> Column:
    """'positive' above 0, 'negative' below 0, 'neutral' at exactly 0; NULL stays NULL."""
    return (
        F.when(score > 0, F.lit("positive"))
        .when(score < 0, F.lit("negative"))
        .when(score == 0, F.lit("neutral"))
    )


_SCORES_DDL = "text string, compound_score double, positive_score double, negative_score double"


def attach_custom_scores(df: DataFrame, text_col: str, scorer, prefix: str = "") -> DataFrame:
    """Add scores from a caller's own scorer, keeping all rows and columns.

    ``scorer`` maps a pandas Series of texts to a pandas DataFrame with the
    columns ``compound_score``, ``positive_score`` and ``negative_score`` (one
    row per text, same order). It runs inside tasks on Arrow batches of the
    distinct non-NULL texts, so each text is scored once; NULL text gets NULL.
    """

    def run(batches):
        for pdf in batches:
            out = scorer(pdf["text"]).reset_index(drop=True)
            out = out[list(SCORE_COLUMNS)].astype("float64")
            out.insert(0, "text", pdf["text"].reset_index(drop=True))
            yield out

    scored = distinct_texts(df, text_col).mapInPandas(run, _SCORES_DDL).select(
        text_digest(F.col("text")).alias("digest"), *[F.col(c).alias(prefix + c) for c in SCORE_COLUMNS]
    )
    return _join_on_text(df, scored, text_col)
