"""Link similar vectors by counting collisions on sorted one-dimensional projections.

Near vectors lie near each other on most random lines. For every vector, a window
around it on each line collects its neighbours; pairs met in enough windows are
verified by their cosine. Vectors of one label are first dealt to cells of similar
direction, several times over, so that the work follows the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionlens.llm.components import connected_components
from opinionlens.llm.tables import in_blocks, saved, with_group_value

COSINE = 0.93
#: At cosine 0.93 a pair differs by at most 0.374 times a normal deviate on each line. It
#: then meets in a window with probability 0.87, and in ``ENOUGH`` of ``LINES`` with 0.99.
LINES, WINDOW, ENOUGH = 24, 0.56, 16
CELL_VECTORS = 4096
#: Probability that a pair at the threshold shares no cell.
MISSED_CELLS = 0.005
QUERIES = 256

VECTOR_SCHEMA = "vec_id long, space string, vector binary"
CELL_SCHEMA = "vec_id long, cell string, turn int, cells binary, copies long, vector binary"
LINK_SCHEMA = "a long, b long, links long"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as unit-length doubles; null where one can't be compared."""
    for batch in batches:
        spaces, vectors = [], []
        for label, vector in zip(batch.column(1).to_pylist(), batch.column(2)):
            values = np.zeros(0)
            if label is not None and vector.is_valid and not vector.values.null_count:
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            top = np.abs(values).max(initial=0.0)
            good = np.isfinite(top) and top > 0
            unit = values / top if good else values
            spaces.append(f"{label}/{len(values)}" if good else None)
            vectors.append((unit / np.sqrt(unit @ unit)).tobytes() if good else None)
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(spaces, pa.string()),
                                          pa.array(vectors, pa.binary())], names=["vec_id", "space", "vector"])


def _turns(bits: int) -> int:
    """How often to deal vectors to cells of ``bits`` halvings."""
    same = (1 - math.acos(COSINE) / math.pi) ** bits
    return 1 if not bits else math.ceil(math.log(MISSED_CELLS) / math.log(1 - same))


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each vector and cell. ``cells`` names its cells in all turns."""
    for batch in batches:
        out = []
        for vec_id, space, vector, copies, size in zip(*(c.to_pylist() for c in batch.columns)):
            values, bits = np.frombuffer(vector), max(0, math.ceil(math.log2(size / CELL_VECTORS)))
            turns = _turns(bits)
            planes = _lines(len(values), turns * bits, 1)
            sides = (planes @ values > 0).reshape(turns, bits) @ (1 << np.arange(bits, dtype=np.int64))
            cells = np.asarray(sides, dtype=np.int64)
            out += [(vec_id, f"{space}/{turn}/{cell}", turn, cells.tobytes(), copies, vector)
                    for turn, cell in enumerate(cells.tolist())]
        if out:
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                             names=["vec_id", "cell", "turn", "cells", "copies", "vector"])


_DRAWN: dict[tuple[int, int, int], np.ndarray] = {}


def _lines(size: int, count: int, seed: int) -> np.ndarray:
    if (size, count, seed) not in _DRAWN:
        _DRAWN[size, count, seed] = np.random.default_rng(seed).standard_normal((count, size))
    return _DRAWN[size, count, seed]


def similar_pairs(vectors: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of unit vectors (i, j) at ``COSINE`` or more, some i at a time: i < j,
    or i of side 0 and j of side 1 if both sides occur."""
    two = side.min() != side.max()
    others = np.flatnonzero(side) if two else np.arange(len(vectors))
    places = vectors @ _lines(vectors.shape[1], LINES, 2).T
    ranks, low, width = [], [], []
    for line in places.T:
        order = np.argsort(line[others], kind="stable")
        rank = np.empty(len(others), dtype=np.uint32)
        rank[order] = np.arange(len(others))
        ends = np.searchsorted(line[others][order], [line - WINDOW, line + WINDOW])
        ranks.append(rank)
        low.append(ends[0].astype(np.uint32))
        width.append((ends[1] - ends[0]).astype(np.uint32))
    queries = np.flatnonzero(side == 0) if two else others
    for at in range(0, len(queries), QUERIES):
        own = queries[at : at + QUERIES]
        first = 0 if two else at
        met = np.zeros((len(own), len(others) - first), dtype=np.uint8)
        for rank, start, size in zip(ranks, low, width):
            # Below a window's start the difference wraps round to a large number.
            met += (rank[None, first:] - start[own][:, None]) < size[own][:, None]
        i, j = np.nonzero(met >= ENOUGH)
        i, j = own[i], others[first + j]
        if not two:
            i, j = i[i < j], j[i < j]
        for part in range(0, len(i), 50_000):
            a, b = i[part : part + 50_000], j[part : part + 50_000]
            near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= COSINE
            yield a[near], b[near]


def _link(rows: list[tuple]) -> list[tuple]:
    """Links of one block: their number for each vector, and pairs that join its groups."""
    ids, sides, turns, cells, copies, vectors = zip(*rows)
    vectors = np.frombuffer(b"".join(vectors)).reshape(len(rows), -1)
    cells = np.frombuffer(b"".join(cells), np.int64).reshape(len(rows), -1)[:, : turns[0]]
    copies, links = np.array(copies), np.zeros(len(rows), dtype=np.int64)
    group, out = np.arange(len(rows)), []
    for i, j in similar_pairs(vectors, np.array(sides)):
        fresh = ~(cells[i] == cells[j]).any(axis=1)  # met in no earlier turn
        i, j = i[fresh], j[fresh]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        while len(apart := np.flatnonzero(group[i] != group[j])):
            a, b = i[apart[0]], j[apart[0]]
            out.append((ids[a], ids[b], 0))
            group[group == group[b]] = group[a]
    return out + [(ids[k], None, int(links[k])) for k in np.flatnonzero(links)]


def _link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, rows, found = None, [], []

    def ready() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b", "links"])

    for batch in batches:
        for block, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if block != now:
                found += _link(rows) if len(rows) > 1 else []
                now, rows = block, []
            rows.append(row)
        if found:
            yield ready()
            found = []
    found += _link(rows) if len(rows) > 1 else []
    if found:
        yield ready()


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", label_col: str = "label",
                 vector_col: str = "embedding") -> DataFrame:
    """Per vector: ``n_links``, others of its label at cosine 0.93 or more, and
    ``component_id``, the smallest id reachable over links.

    Vectors that are null, empty, zero or hold null or non-finite values link with
    nothing, as do those without a label; vectors of different length never link.
    Equal vectors are compared once. Ids must be unique; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    packed = saved(rows.mapInArrow(_pack, VECTOR_SCHEMA), "unit_vectors")
    keyed = packed.select("vec_id", F.sha1(F.concat(F.encode("space", "UTF-8"), "vector")).alias("content"), F.lit(1).alias("one"))
    first = with_group_value(keyed, "content", "vec_id", F.col("vec_id"), F.min).withColumnRenamed("of_group", "first")
    equal = saved(with_group_value(first, "content", "one", F.col("vec_id"), F.sum)
                  .select("vec_id", F.coalesce("first", "vec_id").alias("first"), F.col("of_group").alias("copies")), "equal_vectors")
    leaders = packed.join(equal.where("first = vec_id and copies is not null"), "vec_id").withColumn("one", F.lit(1))
    sized = with_group_value(leaders, "space", "one", F.col("vec_id"), F.sum)
    cells = sized.select("vec_id", "space", "vector", "copies", "of_group").mapInArrow(_deal, CELL_SCHEMA)
    blocks = in_blocks(cells, "cell", "vec_id", CELL_VECTORS * 2).select("block", "vec_id", "side", "turn", "cells", "copies", "vector")
    found = saved(blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_link_blocks, LINK_SCHEMA), "vector_links")

    groups = connected_components(found.where("b is not null").select("a", "b").unionByName(
        equal.where("first <> vec_id").select(F.col("vec_id").alias("a"), F.col("first").alias("b"))))
    counts = equal.select("vec_id", "first", F.coalesce(F.col("copies") - 1, F.lit(0)).alias("others"), F.lit(0).alias("links"))
    met = found.where("b is null").select(F.lit(None).cast("long").alias("vec_id"), F.col("a").alias("first"),
                                          F.lit(0).cast("long").alias("others"), "links")
    totals = with_group_value(counts.unionByName(met), "first", "links", F.coalesce("vec_id", F.lit(0)), F.sum)
    return (totals.where("vec_id is not null").join(groups, F.col("vec_id") == F.col("node"), "left")
            .select(F.col("vec_id").alias(id_col), (F.col("others") + F.col("of_group")).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the embeddings and keep one of each group."""
    linked = link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
