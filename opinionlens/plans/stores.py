"""Stores: Parquet tables partitioned by keyword, with the write rules of the
analysis: append, upsert on a key, and overwrite of one keyword's partition.

Partition values are always read back with an explicit schema, so a keyword such
as ``007`` stays the string ``'007'``. Partitioned writes use the REBALANCE hint
rather than a repartition by keyword: each task writes few files, and adaptive
execution splits a keyword holding a third of all rows across many tasks.

Upserts are copy-on-write per keyword partition: the partitions touched by a
batch are read (pruned to those keywords), merged with the batch by the
supersede order, and replaced with a dynamic partition overwrite. Other keywords
are not read or rewritten. A merge is idempotent: replaying a batch leaves the
store unchanged, which is what makes streaming micro-batch replays exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinionlens.operators.tweets import latest


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_store(spark: SparkSession, path: str, schema: T.StructType,
               keywords: Sequence[str] | None = None,
               partition: str = "keyword") -> DataFrame:
    """Read a partitioned store with its schema; ``keywords`` restricts the read
    to those partitions (partition pruning). A store never written reads empty."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    if keywords is not None:
        df = df.where(F.col(partition).isin(list(keywords)))
    return df.select(*schema.fieldNames())


def _balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by the output partition before a partitioned write, so each
    task writes few files. The REBALANCE hint lets adaptive execution split a
    partition holding a hot keyword across several tasks and merge small ones,
    unlike a plain repartition by the partition columns."""
    return df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows; existing rows are kept, so a repeated upload is stored twice."""
    w = _balanced(df, partition_by).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str] = ("keyword",),
                         balance: bool = True) -> None:
    """Replace only the partitions that ``df`` holds rows for; other partitions
    stay. A frame with no rows changes nothing. ``balance=False`` writes the tasks'
    rows as they are, for frames already grouped by the output partition."""
    (
        (_balanced(df, partition_by) if balance else df).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _current(spark: SparkSession, path: str, schema: T.StructType, touched: DataFrame, partition: str) -> DataFrame:
    """The stored rows of the partitions that ``touched`` names."""
    return spark.read.schema(schema).parquet(path).join(touched.select(partition).distinct(), partition, "left_semi")


def upsert(spark: SparkSession, path: str, batch: DataFrame, schema: T.StructType,
           keys: Sequence[str], order: Sequence[str], partition: str = "keyword") -> None:
    """Merge ``batch`` into the store on ``keys``: a record replaces the stored one
    only when it is greater in ``order``, so repeats and late arrivals of older
    records change nothing.

    Only the partitions of the batch's keywords are read and rewritten; the
    current rows of those partitions are found with a semi join on the batch's
    distinct keywords, which Spark turns into partition pruning.
    """
    batch = batch.select(*schema.fieldNames())
    if exists(spark, path):
        merged = latest(_current(spark, path, schema, batch, partition).unionByName(batch), keys, order)
    else:
        merged = latest(batch, keys, order)
    overwrite_partitions(merged.select(*schema.fieldNames()), path, [partition])


def upsert_unique(spark: SparkSession, path: str, batch: DataFrame, schema: T.StructType,
                  keys: Sequence[str], order: Sequence[str], touched: DataFrame,
                  pack: Callable[[DataFrame], DataFrame], unpack: Callable[[DataFrame], DataFrame]) -> None:
    """``upsert`` for a batch that holds each key once, with a single shuffle of the store.

    ``keys`` begin with the partition column. Rows are dealt out by ranges of the keys:
    a task gets few keywords, a hot keyword is spread over several tasks, and each task
    merges and writes what it got. ``touched`` holds the batch's keywords, from a cheaper
    source than ``batch``. The shuffle leaves out the store's derived columns: ``unpack``
    turns stored rows into the columns of ``batch``, ``pack`` turns merged rows into ``schema``.
    """
    rows = batch
    if exists(spark, path):
        rows = unpack(_current(spark, path, schema, touched, keys[0])).unionByName(batch)
    merged = latest(rows.repartitionByRange(*keys), keys, order)
    overwrite_partitions(pack(merged).select(*schema.fieldNames()), path, [keys[0]], balance=False)
