"""Join documents whose sets of word shingles are similar, and name their groups.

Documents that could be similar first meet by shared signatures of their sets;
then each neighbourhood is joined exactly over a prefix tree (see ``prefix_tree``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionlens.llm import textscan
from opinionlens.llm.components import connected_components
from opinionlens.llm.prefix_tree import linked_pairs
from opinionlens.llm.tables import in_blocks, saved, with_group_value

WIDTH = 5
#: A pair at similarity 0.8 shares none of the signatures with probability
#: (1 - 0.8 ** ROWS) ** SIGNATURES = 5e-8.
SIGNATURES, ROWS = 32, 4
#: Neighbourhoods above this many sets are joined in blocks, each pair of blocks a task's work.
BLOCK_SETS = 4000
SET_SCHEMA = "doc_id long, n_shingles long, content string, signatures array<long>"


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sorted distinct shingles of each text: first row, elements, bounds."""
    for first, hashes, bounds, _ in textscan.words(texts):
        found, rows = textscan.shingles(hashes, bounds, WIDTH)
        order = np.argsort(found)
        order = order[np.argsort(rows[order], kind="stable")]
        found, rows = found[order], rows[order]
        fresh = np.ones(len(found), dtype=bool)
        fresh[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
        yield first, found[fresh], np.searchsorted(rows[fresh], np.arange(len(bounds)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = textscan.mix(np.arange(1, SIGNATURES * ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    for batch in batches:
        ids = batch.column(0).cast(pa.int64())
        for first, found, bounds in _sets(batch.column(1)):
            n, sizes = len(bounds) - 1, np.diff(bounds)
            filled = np.flatnonzero(sizes)
            content, signatures = [None] * n, [None] * n
            if len(filled):
                at = bounds[:-1][filled]
                sums = [np.add.reduceat(textscan.mix(found + np.uint64(k)), at) for k in (1, 2)]
                short = (found >> np.uint64(32)).astype(np.uint32)
                keys = np.zeros((len(filled), SIGNATURES), dtype=np.uint64)
                for k, factor in enumerate(factors):
                    least = np.minimum.reduceat(short * factor, at)
                    keys[:, k // ROWS] = keys[:, k // ROWS] * textscan.BASE + least + np.uint64(k)
                keys = textscan.mix(keys).view(np.int64)
                for k, row in enumerate(filled):
                    content[row] = f"{sizes[row]:x}-{sums[0][k]:x}-{sums[1][k]:x}"
                    signatures[row] = keys[k]
            yield pa.RecordBatch.from_arrays(
                [ids[first : first + n], pa.array(sizes, pa.int64()), pa.array(content, pa.string()),
                 pa.array(signatures, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "content", "signatures"])


def _to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text, the last column, by its packed set."""
    for batch in batches:
        others = batch.columns[:-1]
        for first, found, bounds in _sets(batch.column(batch.num_columns - 1)):
            packed = [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([c[first : first + len(packed)] for c in others] + [pa.array(packed, pa.binary())],
                                             names=["doc_id", "block", "side", "elements"])


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sets of each block; rows of a block follow each other."""
    def joined(ids: list[int], sides: list[int], packed: list[bytes]) -> list[tuple[int, int]]:
        if len(ids) < 2:
            return []
        bounds = np.concatenate([[0], np.cumsum([len(p) // 8 for p in packed])])
        return [(ids[a], ids[b]) for a, b in
                linked_pairs(np.frombuffer(b"".join(packed), np.uint64), bounds, np.array(sides))]

    now, ids, sides, packed, pairs = None, [], [], [], []
    for batch in batches:
        for doc_id, block, side, elements in zip(*(c.to_pylist() for c in batch.columns)):
            if block != now:
                pairs += joined(ids, sides, packed)
                now, ids, sides, packed = block, [], [], []
            ids.append(doc_id)
            sides.append(side)
            packed.append(elements)
        if pairs:
            yield pa.RecordBatch.from_pydict({"a": [p[0] for p in pairs], "b": [p[1] for p in pairs]})
            pairs = []
    if pairs := joined(ids, sides, packed):
        yield pa.RecordBatch.from_pydict({"a": [p[0] for p in pairs], "b": [p[1] for p in pairs]})


def near_copy_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id reachable
    over links of similarity 0.8 or more.

    Words are the runs without white space, A-Z read as a-z; a text of fewer than
    five words is one shingle. Null, empty and blank texts have no shingles and link
    with nothing. Equal sets link whatever their texts. Rows with a null id link with
    nothing; rows repeated with one id are one node. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = saved(rows.mapInArrow(_describe, SET_SCHEMA), "shingle_sets")
    first = saved(with_group_value(sets.where("doc_id is not null").select("doc_id", "content"), "content", "doc_id",
                                   F.col("doc_id"), F.min), "first_of_equal_sets")
    copies = first.where("of_group <> doc_id").select(F.col("doc_id").alias("a"), F.col("of_group").alias("b"))

    leaders = sets.join(first.where("of_group = doc_id").select("doc_id"), "doc_id", "left_semi")
    signed = leaders.select("doc_id", F.explode("signatures").alias("signature"))
    met = with_group_value(signed, "signature", "doc_id", F.col("doc_id"), F.min)
    near = connected_components(met.select(F.col("doc_id").alias("a"), F.col("of_group").alias("b")))

    placed = in_blocks(near.withColumnRenamed("node", "doc_id"), "component", "doc_id", BLOCK_SETS)
    wanted = rows.join(placed, "doc_id").select("doc_id", "block", "side", "text")
    filled = wanted.mapInArrow(_to_sets, "doc_id long, block string, side int, elements binary")
    links = filled.repartition("block").sortWithinPartitions("block").mapInArrow(_join_blocks, "a long, b long")

    groups = connected_components(links.unionByName(copies))
    return (sets.join(groups, sets.doc_id == groups.node, "left")
            .select(F.col("doc_id").alias(id_col), "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copy_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
