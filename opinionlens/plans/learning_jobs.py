"""Jobs that learn from the data: a sentiment classifier trained on the human
consensus labels, an iterative refit of the lexicon's valences, and the
abbreviations that should not end a sentence."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionlens.functions.text import split_whitespace, tokens
from opinionlens.operators import tweets
from opinionlens.operators.lexicon import load_lexicon
from opinionlens.operators.scoring import SCORE_COLUMNS, Words, attach_scores
from opinionlens.plans import tweet_jobs, upload_jobs
from opinionlens.plans.analytics_jobs import labelled_texts
from opinionlens.session import cut_lineage, new_store_dir
from opinionlens.sources import tables
from opinionlens.sources import uploads as up

HOLDOUT_MOD = 5


def _features(df: DataFrame, w: Words) -> DataFrame:
    scored = attach_scores(df, w, "full_text")
    return scored.withColumn(
        "terms", F.transform(tokens(F.coalesce(F.col("full_text"), F.lit(""))), lambda t: F.lower(t))
    ).fillna(0.0, subset=list(SCORE_COLUMNS))


def classifier_pipeline() -> Pipeline:
    """Hashed term counts plus the three lexicon scores, into a multinomial
    logistic regression."""
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="skip"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 16),
        VectorAssembler(inputCols=["tf", *SCORE_COLUMNS], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label_idx", maxIter=50, regParam=0.01),
    ])


def sentiment_classifier(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Train on consensus-labelled tweets whose id mod 5 is not 0, report the
    held-out accuracy beside the majority-class baseline, save the model, and
    label every distinct English tweet with text."""
    root = store_dir or new_store_dir(spark, "sentiment_classifier")
    w = tweet_jobs.words(spark, data_dir)
    lab = labelled_texts(spark, data_dir).where(F.col("full_text").isNotNull())
    lab = cut_lineage(_features(lab, w))
    train = lab.where(F.col("tweet_id") % HOLDOUT_MOD != 0)
    held = lab.where(F.col("tweet_id") % HOLDOUT_MOD == 0)
    model = classifier_pipeline().fit(train)
    model.write().overwrite().save(root + "/model")
    labels = model.stages[0].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    majority = train.groupBy("label").count().orderBy(F.col("count").desc(), "label").first()
    scored_held = to_label.transform(model.transform(held))
    metrics = scored_held.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.lit(majority["label"] if majority else None)).cast("double"))
        .alias("majority_baseline"),
    )
    metrics.write.mode("overwrite").parquet(root + "/metrics")
    latest = tweets.latest_by_id(tables.tweets(spark, data_dir))
    targets = latest.where((F.col("lang") == "en") & F.col("full_text").isNotNull()).select(
        F.col("id").alias("tweet_id"), "full_text", F.lit("neutral").alias("label")
    )
    fitted = PipelineModel(stages=model.stages[1:])
    out = to_label.transform(fitted.transform(_features(targets, w)))
    return out.select("tweet_id", "predicted")


def lexicon_weight_fit(spark: SparkSession, data_dir: str, rounds: int = 3, rate: float = 0.5,
                       store_dir: str | None = None) -> DataFrame:
    """Refit valences so rule-based scores agree better with consensus labels.

    Each round scores the labelled texts with the current valences, takes each
    text's error against its label (+1, -1 or 0 for positive, negative, neutral),
    and moves every term's valence by ``rate`` times the mean error of the texts
    containing it, times 4. Tweets whose id is divisible by 5 are held out: ``history``
    tells the agreement on them before the first round and after each one, so its last
    row is that of the returned valences. Each round's lexicon is checkpointed, so the
    plan does not grow with the rounds."""
    root = store_dir or new_store_dir(spark, "lexicon_weight_fit")
    modifiers = tables.modifiers(spark, data_dir)
    base = load_lexicon(tables.lexicon(spark, data_dir))
    target = F.when(F.col("label") == "positive", 1.0).when(F.col("label") == "negative", -1.0).otherwise(0.0)
    lab = labelled_texts(spark, data_dir).where(F.col("full_text").isNotNull()).select(
        "tweet_id", "full_text", target.alias("target")
    )
    lab = cut_lineage(lab.withColumn(
        "terms", F.array_distinct(F.transform(tokens(F.col("full_text")), lambda t: F.lower(t)))
    ))
    held_out = F.col("tweet_id") % HOLDOUT_MOD == 0
    current = base
    for r in range(rounds + 1):
        scored = attach_scores(lab, Words.from_tables(current, modifiers), "full_text").withColumn(
            "err", F.col("target") - F.col("compound_score"))
        scored.where(held_out).agg(
            F.lit(r).alias("round"),
            F.count(F.lit(1)).alias("tweets"),
            F.avg(F.abs("err")).alias("mean_abs_error"),
            F.avg((F.signum("compound_score") == F.col("target")).cast("double")).alias("agreement"),
        ).write.mode("append").parquet(root + "/history")
        if r < rounds:
            per_term = scored.where(~held_out).select(F.explode("terms").alias("term"), "err").groupBy("term").agg(
                F.avg("err").alias("mean_err"))
            moved = F.col("valence") + F.coalesce(F.col("mean_err"), F.lit(0.0)) * (rate * 4.0)
            current = cut_lineage(current.join(per_term, "term", "left").select("term", moved.alias("valence")))
    current.write.mode("overwrite").parquet(root + "/lexicon")
    return base.withColumnRenamed("valence", "original_valence").join(
        current.withColumnRenamed("valence", "fitted_valence"), "term"
    )


def abbreviation_learning(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Words ending in a period that behave like abbreviations in the uploaded text.

    For each period-ending word: how often it occurs, how often the next word
    starts in lower case (a sentence rarely does), and how often the same word
    occurs without the period. A word is taken as an abbreviation when it occurs
    at least ``min_count`` times, is followed by a lower-case word at least half
    the time, or is short and never seen without its period."""
    routed = up.route(tables.uploads(spark, data_dir))
    lines = up.text_lines(routed).select(F.col("value").alias("text"))
    items = upload_jobs.text_items(routed).where(F.col("format") != "txt").select("text")
    texts = lines.unionByName(items).where(F.col("text").isNotNull())
    words = texts.select(split_whitespace(F.col("text")).alias("w")).select(
        F.posexplode("w").alias("i", "word"), "w"
    ).select("word", F.get("w", F.col("i") + 1).alias("next"))
    dotted = words.where(F.col("word").rlike("^[A-Za-z][A-Za-z.]*\\.$"))
    stats = dotted.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count(F.when(F.col("next").rlike("^[a-z]"), 1)).alias("followed_by_lower"),
    )
    bare = words.select(F.concat(F.col("word"), F.lit(".")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("without_period")
    )
    s = stats.join(bare, "word", "left").fillna(0, subset=["without_period"])
    lower_share = F.col("followed_by_lower") / F.col("occurrences")
    is_abbrev = (F.col("occurrences") >= min_count) & (
        (lower_share >= 0.5) | ((F.col("without_period") == 0) & (F.char_length("word") <= 5))
    )
    return s.select(
        "word", "occurrences", "followed_by_lower", "without_period",
        lower_share.alias("lower_share"), is_abbrev.alias("is_abbreviation"),
    )
