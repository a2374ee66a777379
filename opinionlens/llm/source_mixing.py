"""Mix sources to target weights by temperature.

A source's weight is its share of all tokens to a power between 0 and 1: 1 keeps
the corpus as it is, 0 gives every source the same weight. The largest source is
read once and smaller ones as often as their weight asks, so no document is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opinionlens.llm.tables import saved

#: Parts that each source is cut into; passes are permutations of these blocks.
BLOCKS = 4096
#: Exponents tried in one pass over the source totals.
GRID = 16
MAX_PASSES = 2.0


#: Scripts without spaces between words: one where a character is about a word, others where four are.
IDEOGRAPHS = r"\p{IsHan}"
UNSPACED = r"\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = f"[{IDEOGRAPHS}]|[{UNSPACED}]{{1,4}}+|[^\\s{IDEOGRAPHS}{UNSPACED}]++"


def word_count(text: Column) -> Column:
    """Words of a text, estimated where its script does not part them."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _boundary(holds: Callable[[list[float]], list[bool]], steps: int = 4) -> float:
    """Smallest exponent in [0, 1] from which on ``holds``, found by repeated section."""
    low, high = 0.0, 1.0
    if holds([0.0])[0]:
        return 0.0
    for _ in range(steps):
        tried = [low + (high - low) * k / GRID for k in range(1, GRID + 1)]
        first = next((k for k, ok in enumerate(holds(tried)) if ok), GRID - 1)
        low, high = (tried[first - 1] if first else low), tried[first]
    return high


def mixing_exponent(shares: DataFrame, max_passes: float = MAX_PASSES, min_entropy: float | None = None) -> float:
    """Exponent for sources with token shares ``share`` (all above 0).

    The smallest at which no source is read more than ``max_passes`` times for one
    pass over the largest. With ``min_entropy``, in nats, flatten no further than
    that entropy needs. Without sources it is 1.
    """
    def measured(exponents: list[float]) -> list:
        sums = [F.struct((F.pow(F.max("share") / F.min("share"), F.lit(1 - a))).alias("passes"),
                         (F.log(F.sum(F.pow("share", F.lit(a)))) - F.lit(a) * F.sum(F.pow("share", F.lit(a)) * F.log("share"))
                          / F.sum(F.pow("share", F.lit(a)))).alias("entropy")) for a in exponents]
        return shares.agg(F.array(*sums)).first()[0]

    if measured([1.0])[0]["passes"] is None:
        return 1.0
    least = _boundary(lambda a: [m["passes"] <= max_passes + 1e-9 for m in measured(a)])
    if min_entropy is None:
        return least
    return max(least, _boundary(lambda a: [m["entropy"] <= min_entropy for m in measured(a)]))


def mix_sources(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                max_passes: float = MAX_PASSES, min_entropy: float | None = None, seed: int = 7) -> DataFrame:
    """Repeat documents so that sources meet their weights.

    Adds ``mix_weight`` (the source's share of the mixture), ``mix_pass`` (from 0)
    and ``mix_position`` in [0, 1); input columns of these names are replaced.
    Reading in order of ``mix_position`` meets the weights throughout. A null source
    is a source of its own. Repeated rows stay repeated. Sources without words are
    read once. A part pass takes whole blocks and misses its budget by one at most.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("mix_source"),
                       F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(BLOCKS)).cast("int").alias("block"))
    blocks = saved(rows.groupBy("mix_source", "block").agg(F.sum(word_count(F.col(f"row.`{text_col}`"))).alias("words")),
                   "mixing_blocks")
    sources = blocks.groupBy("mix_source").agg(F.sum("words").alias("source_words"))
    total = sources.agg(F.sum("source_words")).first()[0] or 0
    shares = saved(sources.withColumn("share", F.col("source_words") / F.lit(float(max(total, 1)))), "mixing_shares")
    filled = shares.where("share > 0")
    exponent = mixing_exponent(filled, max_passes, min_entropy)
    largest, norm = filled.agg(F.max("share"), F.sum(F.pow("share", F.lit(exponent)))).first()
    passes = F.when(F.col("share") > 0, F.pow(F.lit(largest or 1.0) / F.col("share"), F.lit(1 - exponent))).otherwise(1.0)
    weight = F.when(F.col("share") > 0, F.pow("share", F.lit(exponent)) / F.lit(norm or 1.0)).otherwise(0.0)
    weighted = shares.select("mix_source", "source_words", passes.alias("passes"), weight.alias("mix_weight"))

    one_pass = Window.partitionBy("mix_source", "mix_pass")
    order = one_pass.orderBy(F.xxhash64(F.lit(seed), "mix_pass", "block"), "block")
    turns = (blocks.withColumnRenamed("mix_source", "own")
             .join(weighted, F.col("own").eqNullSafe(F.col("mix_source")))
             .select("*", F.explode(F.sequence(F.lit(0), F.ceil(F.col("passes") - 1e-9).cast("int") - 1)).alias("mix_pass"))
             .withColumn("middle", F.sum("words").over(order) - F.col("words") / 2)
             .withColumn("at", (F.row_number().over(order) - 0.5) / F.count("*").over(one_pass)))
    rest = F.col("passes") - F.col("mix_pass")
    plan = turns.where((rest > 1 - 1e-9) | (F.col("middle") < rest * F.col("source_words"))).select(
        F.col("mix_source").alias("own"), F.col("block").alias("own_block"), "mix_weight", "mix_pass",
        F.least((F.col("mix_pass") + F.col("at")) / F.col("passes"), F.lit(1 - 1e-9)).alias("mix_position"))
    mixed = rows.join(plan, F.col("own").eqNullSafe(F.col("mix_source")) & (F.col("own_block") == F.col("block")))
    added = ("mix_weight", "mix_pass", "mix_position")
    return mixed.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in added], *added)


def documents_by_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources of all documents; one row for each time a document is read."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "source", "mix_weight", "mix_pass", "mix_position")
