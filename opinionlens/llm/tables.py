"""Small helpers shared by the jobs over training text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinionlens.session import new_checkpoint_dir


def saved(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    ``compression`` is a Parquet codec; None leaves it to the session."""
    path = new_checkpoint_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_group_value(df: DataFrame, key: str, value: str, by: Column, combine=F.max, shares: int = 64) -> DataFrame:
    """Add ``combine(value)`` over all rows of the same ``key`` as column ``of_group``.

    Rows of a key are first reduced in ``shares`` parts, chosen by the hash of
    ``by``, and the result is handed back to each part, so a key holding many rows
    is spread over that many groups in every shuffle. Rows with a null key get null.
    """
    rows = df.withColumn("share", F.pmod(F.xxhash64(by), F.lit(shares)).cast("int"))
    parts = rows.where(F.col(key).isNotNull()).groupBy(key, "share").agg(combine(value).alias("of_group"))
    whole = parts.groupBy(key).agg(combine("of_group").alias("of_group"), F.collect_list("share").alias("parts"))
    return rows.join(whole.select(key, "of_group", F.explode("parts").alias("share")), [key, "share"], "left").drop("share")


def in_blocks(df: DataFrame, group: str, row: str, size: int) -> DataFrame:
    """Cut groups of more than ``size`` rows into blocks that pairwise tasks can join.

    Adds ``block``, naming one task's work, and ``side``. A group that fits is one
    block with side 0. In a larger group each row takes part once with every part of
    the group: in a block of two parts, rows of side 0 meet those of side 1.
    """
    counted = with_group_value(df.withColumn("one", F.lit(1)), group, "one", F.col(row), F.sum).drop("one")
    parts = F.ceil(F.col("of_group") / size).cast("int")
    placed = counted.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64(row), F.col("parts")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    name = F.concat_ws("-", group, F.least("part", "other"), F.greatest("part", "other"))
    return placed.withColumn("block", name).withColumn("side", (F.col("part") > F.col("other")).cast("int")).drop(
        "of_group", "parts", "part", "other")
