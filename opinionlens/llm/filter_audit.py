"""Audit how text filters interact: what each removes, in every order of applying them.

Two of the filters look at words. They are decided from a sparse document-term matrix:
tasks count the words of their documents in shards of compressed sparse rows, and a
dictionary over all documents gives each word one column in all shards. A row's sum is
the document's number of words, and its number of entries that of distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionlens.llm import textscan
from opinionlens.llm.tables import saved, with_group_value

#: Bytes of text whose words are counted together as one shard.
SHARD_BYTES = 16 << 20
#: Words of a shard that are sorted at once.
SORTED_WORDS = 1 << 18
#: Words of the dictionary that a task packs by shard at once.
PACKED_WORDS = 1 << 20
#: Codec of the matrix's tables. Their packed numbers hold many small values, which only a codec with entropy coding shortens.
PACKED = "zstd"
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
MARKUP = "#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

#: ``row_starts``, ``counts`` and ``own`` are packed 32-bit integers.
SHARD_SCHEMA = """shard long, doc_ids array<long>, parts array<string>, digests array<string>, points array<long>,
    capitals array<long>, marked array<boolean>, row_starts binary, counts binary, own binary, words string"""
WORD_SCHEMA = "shard long, at int, word string, column long"
ROW_SCHEMA = """doc_id long, part string, digest string, points long, capitals long, marked boolean,
    n_words long, n_distinct long"""

#: What ``filter_interactions`` returns, stated over every document and order.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
failing AS (SELECT part, coalesce(quality, 0) = 1 AS good, coalesce(toxic, 0) = 1 AS toxic,
    CASE WHEN len(words) < 200 THEN 'A' ELSE '' END
    || CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END
    || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text) THEN 'C' ELSE '' END
    || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
    || CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' ELSE '' END AS failed
  FROM texts LEFT JOIN labels USING (doc_id)),
letters(x) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
orders AS (SELECT a.x || b.x || c.x || d.x || e.x AS o
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (SELECT o, s::INT AS step, o[s] AS own, o[:s - 1] AS before FROM orders, range(1, 6) r(s)),
met AS (SELECT part, o, step, own, good, toxic, failed, contains(failed, own) AS fails,
    before <> '' AND failed <> '' AND regexp_matches(before, '[' || failed || '-]') AS gone
  FROM failing, steps),
counted AS (SELECT part, o, step, own,
    count(*) FILTER (NOT fails AND NOT gone) AS kept, count(*) FILTER (fails AND NOT gone) AS removed,
    count(*) FILTER (fails AND gone) AS redundant, count(*) FILTER (failed = own) AS unique_fails,
    count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
    count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
  FROM met GROUP BY ALL)
SELECT part, o AS filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
  sum(removed) OVER (PARTITION BY part, own)::BIGINT AS shapley FROM counted
"""


def _per_row(data: bytes, offsets: np.ndarray, wanted: bytes) -> np.ndarray:
    """How many of each text's bytes are among the ``wanted`` ones."""
    flags = np.frombuffer(data.translate(bytes(b in wanted for b in range(256))), bool)
    return np.array([np.count_nonzero(flags[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], np.int64)


def _count_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Row starts, columns and counts of the texts' words, and the word of each column."""
    split = pc.ascii_split_whitespace(texts)
    coded, bounds = split.flatten().dictionary_encode(), np.array(split.offsets, np.int64)
    del split
    words, bounds = coded.indices.to_numpy(zero_copy_only=False), bounds - bounds[0]
    width = max(1, len(coded.dictionary))
    blank = pc.index(coded.dictionary, "").as_py()  # white space at a text's ends
    starts, columns, counts, total = [], [], [], 0
    for first, end in textscan.row_slices(bounds, SORTED_WORDS):
        word = words[bounds[first] : bounds[end]]
        cells = np.repeat(np.arange(end - first) * width, np.diff(bounds[first : end + 1])) + word
        cells, n = np.unique(cells[word != blank], return_counts=True)
        starts.append(np.searchsorted(cells, np.arange(end - first) * width) + total)
        columns.append((cells % width).astype("<i4"))
        counts.append(n.astype("<i4"))
        total += len(cells)
    return np.append(np.concatenate(starts), total), np.concatenate(columns), np.concatenate(counts), coded.dictionary


def _one_row(value: bytes | np.ndarray | pa.Array) -> pa.Array:
    """Bytes, or a list of values, as a column of one row."""
    if isinstance(value, bytes):
        return pa.array([value], pa.binary())
    return pa.ListArray.from_arrays([0, len(value)], value if isinstance(value, pa.Array) else pa.array(value))


def _shard(number: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Some documents as one row: what is known of each, its entries, and the shard's words."""
    texts = rows.column("text").cast(pa.large_string())
    data, offsets = textscan.flat_bytes(texts)
    data = data.tobytes()
    capitals, marked = (_per_row(data, offsets, wanted) for wanted in (CAPITALS, MARKUP.encode()))
    del data
    starts, columns, counts, words = _count_words(texts)
    values = {
        "doc_ids": rows.column("doc_id"), "parts": rows.column("part"), "digests": rows.column("digest"),
        "points": pc.utf8_length(texts).cast(pa.int64()), "capitals": capitals, "marked": marked > 0,
        "row_starts": starts.astype("<i4").tobytes(), "counts": counts.tobytes(), "own": columns.tobytes()}
    return pa.RecordBatch.from_pydict({
        "shard": pa.array([number], pa.int64()), **{k: _one_row(v) for k, v in values.items()},
        "words": pa.array([" ".join(words.to_pylist())])})


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first, end in textscan.row_slices(textscan.flat_bytes(batch.column("text"))[1], SHARD_BYTES):
            yield _shard(number, batch.slice(first, end - first))
            number += 1
        del batch
        pa.default_memory_pool().release_unused()  # workers live on after their task


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct words of a task's sorted rows; repeats of a word lose their text."""
    number, last = (TaskContext.get().partitionId() << 40) - 1, None
    for batch in batches:
        if batch.num_rows:
            words = batch.column("word")
            new = np.ones(len(words), bool)
            new[0] = words[0].as_py() != last
            new[1:] = pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
            numbers = number + np.cumsum(new)
            number, last = int(numbers[-1]), words[-1].as_py()
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("at"), pc.if_else(pa.array(new), words, None), pa.array(numbers)],
                names=["shard", "at", "word", "column"])


def number_words(shards: DataFrame) -> DataFrame:
    """The dictionary of all shards. Each word of a shard (``at`` tells its place there) gets
    a ``column`` that is the same in every shard and no other word's; its first row has the word."""
    rows = shards.select("shard", F.posexplode(F.split("words", " ")).alias("at", "word"))
    ordered = rows.repartition("word").sortWithinPartitions("word")
    return saved(ordered.mapInArrow(_number_words, WORD_SCHEMA), "term_dictionary", PACKED)


def _pack_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places and columns of a task's words, packed by shard so that they travel as few rows."""
    def packed(rows: pa.Table) -> pa.RecordBatch:
        shard, at, column = (rows.column(c).to_numpy() for c in ("shard", "at", "column"))
        order = np.argsort(shard, kind="stable")
        shard = shard[order]
        first = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
        values = [[part.tobytes() for part in np.split(v[order].astype(kind), first[1:])] for v, kind in ((at, "<i4"), (column, "<i8"))]
        return pa.RecordBatch.from_arrays([pa.array(shard[first]), *(pa.array(v, pa.binary()) for v in values)],
                                          names=["shard", "at", "column"])

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= PACKED_WORDS:
            yield packed(pa.Table.from_batches(waiting))
            waiting, size = [], 0
    if size:
        yield packed(pa.Table.from_batches(waiting))


def _renumber(shard: pa.Table, known: pa.Table) -> pa.Table:
    """The dictionary's numbers in place of a shard's own ones."""
    at, column = (np.frombuffer(b"".join(known.column(c).to_pylist()), kind) for c, kind in (("at", "<i4"), ("column", "<i8")))
    numbers = np.zeros(len(at), "<i8")
    numbers[at] = column
    own = np.frombuffer(shard.column("own")[0].as_buffer(), "<i4")
    return pa.table({"shard": shard.column("shard"), "columns": pa.array([numbers[own].tobytes()], pa.binary())})


class TermMatrix(NamedTuple):
    """Compressed sparse rows in shards, as tables that share the column ``shard``.

    ``rows`` holds where each row's entries begin (``row_starts``), their ``counts``, and a
    value of each row for every other column. ``columns`` holds the entries' columns, packed
    64-bit numbers of the ``dictionary`` of all documents.
    """
    rows: DataFrame
    columns: DataFrame
    dictionary: DataFrame


def term_matrix(docs: DataFrame) -> TermMatrix:
    """The document-term matrix of ``docs`` (doc_id, part, text, digest).

    A shard is some texts of one task, so its words fit in memory.
    """
    shards = saved(docs.mapInArrow(_build_shards, SHARD_SCHEMA), "term_shards", PACKED)
    dictionary = number_words(shards)
    numbers = dictionary.select("shard", "at", "column").mapInArrow(_pack_numbers, "shard long, at binary, column binary")
    together = shards.select("shard", "own").groupBy("shard").cogroup(numbers.groupBy("shard"))
    columns = saved(together.applyInArrow(_renumber, "shard long, columns binary"), "term_columns", PACKED)
    return TermMatrix(shards.drop("own", "words"), columns, dictionary)


def _read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with its number of words, a row's sum, and of distinct ones, its number of entries."""
    described = ["doc_ids", "parts", "digests", "points", "capitals", "marked"]
    for batch in batches:
        for i in range(batch.num_rows):
            starts, counts = (np.frombuffer(batch.column(c)[i].as_buffer(), "<i4") for c in ("row_starts", "counts"))
            sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).slice(i, 1).flatten() for c in described]
                + [pa.array(np.diff(sums[starts])), pa.array(np.diff(starts).astype(np.int64))],
                names=["doc_id", "part", "digest", "points", "capitals", "marked", "n_words", "n_distinct"])


def failed_filters(docs: DataFrame, part_col: str = "lang") -> DataFrame:
    """One row per document: doc_id, part, and ``failed``, the letters of the filters it fails.

    A: fewer than 200 words. B: under half of the words are distinct. C: over 3% capitals
    A-Z. D: holds one of ``#$%&*|``. E: its text equals that of a smaller doc_id. A null
    text is empty, a null part the empty string. Rows may repeat; equal ids do not make
    each other copies. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                       text.alias("text"), F.sha2(text, 256).alias("digest"))
    described = term_matrix(rows).rows.drop("shard").mapInArrow(_read_rows, ROW_SCHEMA)
    firsts = with_group_value(described, "digest", "doc_id", F.col("doc_id"), F.min)
    fails = {
        "A": F.col("n_words") < LEAST_WORDS,
        "B": 100 * F.col("n_distinct") < LEAST_DISTINCT_PERCENT * F.col("n_words"),
        "C": 100 * F.col("capitals") > MOST_CAPITALS_PERCENT * F.col("points"),
        "D": F.col("marked"),
        "E": F.col("doc_id") > F.col("of_group"),
    }
    return firsts.select("doc_id", "part", F.concat_ws("", *[F.when(c, F.lit(f)) for f, c in fails.items()]).alias("failed"))


def count_interactions(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter removes per part, in every order of the filters.

    ``failed`` has columns part, failed, good and toxic. Documents are first counted by
    the set of filters they fail, so the orders meet at most 2^n rows a part.
    """
    sets = failed.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic"))
    orders = F.array(*[F.lit("".join(o)) for o in permutations(filters)])
    steps = sets.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    before = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    fails = F.contains("failed", own)
    gone = F.call_function("translate", before, F.col("failed"), F.lit("")) != before
    # In each order the first of a document's failing filters removes it; over all orders, each equally often.
    removals = F.floor(F.lit(factorial(len(filters))) / F.length("failed"))

    def total(which, n="n"):
        return F.coalesce(F.sum(F.when(which, F.col(n))), F.lit(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"), total(F.col("failed") == own).alias("unique_fails"),
        total(fails & ~gone, "n_good").alias("good_lost"), total(fails & ~gone, "n_toxic").alias("toxic_lost"),
        F.coalesce(F.sum(F.when(fails, F.col("n") * removals)), F.lit(0)).cast("long").alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Interactions of the filters of ``failed_filters``, with the labelled good and toxic
    documents that each step loses. Documents without a label count as neither."""
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return count_interactions(failed_filters(docs).join(marks, "doc_id", "left"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the filters on all documents, per language."""
    return audit_filters(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
