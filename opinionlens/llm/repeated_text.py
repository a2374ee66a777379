"""Remove passages that occur more than once, by prefix doubling over text positions.

A string's rank stands for its content; the rank of a string twice as long is the
pair of its halves' ranks. Spark sorts positions by rank and drops those with a rank
of their own, first at 200 bytes for positions chosen by content, then at 400:

1. Every 400-byte string holds a chosen position in its first half, the same one in
   all copies. Where the 200 bytes after it are unique, so are all strings it stands for.
2. Neighbouring strings that stand or fall together are ranked as one passage.
3. Only strings at the edges of repeated passages are ranked one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionlens.llm import textscan
from opinionlens.llm.tables import saved

LENGTH = 400
HALF, QUARTER = LENGTH // 2, LENGTH // 4
GRAM = 12

#: Strings begin at ``first`` to ``last``. ``spread`` decides the task, ``rank`` and
#: ``passage`` the order; ``known`` marks rows whose passage was already seen twice.
RANKED = "spread long, rank long, passage long, known boolean, doc_id long, first long, last long"
FOUND = "doc_id long, first long, last long, repeated boolean, asks boolean"


class Ranks:
    """Ranks of the strings in one array of bytes, by doubling."""

    def __init__(self, data: np.ndarray):
        self.of = textscan.SpanHasher(data)

    def half(self, at: np.ndarray) -> np.ndarray:
        return _pair(self.of(at, at + QUARTER), self.of(at + QUARTER, at + HALF))

    def whole(self, at: np.ndarray) -> np.ndarray:
        return _pair(self.half(at), self.half(at + HALF))


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return textscan.mix(left * textscan.BASE + right)


def _parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the texts: bytes, and for each text in them its row, its start in the
    slice and its offset in the whole text. Long texts come in overlapping slices."""
    data, offsets = textscan.flat_bytes(texts)
    for first, end in textscan.row_slices(offsets):
        part = data[offsets[first] : offsets[end]]
        if end == first + 1 and len(part) > textscan.PIECE_BYTES:
            for at in range(0, len(part) - LENGTH + 1, textscan.PIECE_BYTES):
                piece = part[at : at + textscan.PIECE_BYTES + LENGTH - 1]
                yield piece, np.array([first]), np.array([0, len(piece)]), np.array([at])
        else:
            yield part, np.arange(first, end), offsets[first : end + 1] - offsets[first], np.zeros(end - first, np.int64)


def _groups(data: np.ndarray, bounds: np.ndarray, of: textscan.SpanHasher):
    """Chosen positions, and the first and last start of the strings each stands for."""
    n = len(data)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    grams = np.arange(n - GRAM + 1)
    least = (of(grams, grams + GRAM) & np.uint64(0xFFFFFFFF00000000)) | grams.astype(np.uint64)
    span = 1
    while span < HALF - GRAM:
        step = min(span, HALF - GRAM - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    chosen = (least[: n - LENGTH + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(chosen) + 1, dtype=np.int64)
    long = np.diff(bounds) >= LENGTH
    np.add.at(inside, bounds[:-1][long], 1)
    np.add.at(inside, bounds[1:][long] - LENGTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[:-1]))
    chosen = chosen[starts]
    edge = np.ones(len(starts) + 1, dtype=bool)
    edge[1:-1] = (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)
    edge = np.flatnonzero(edge)
    return chosen[edge[:-1]], starts[edge[:-1]], starts[edge[1:] - 1]


def _ranked(rank, passage, docs, first, last) -> pa.RecordBatch:
    """Rows to sort. Of rows with the same passage only one goes to the task of its
    rank; the others are known to be repeated and go anywhere."""
    order = np.argsort(passage, kind="stable")
    again = np.zeros(len(order), dtype=bool)
    again[order[1:]] = passage[order[1:]] == passage[order[:-1]]
    known = again.copy()
    known[order[:-1]] |= again[order[1:]]
    spread = np.where(again, textscan.mix(docs.astype(np.uint64) * textscan.BASE + first.astype(np.uint64)), rank)
    return pa.RecordBatch.from_arrays(
        [pa.array(c) for c in (spread.view(np.int64), rank.view(np.int64), passage.view(np.int64), known, docs, first, last)],
        names=["spread", "rank", "passage", "known", "doc_id", "first", "last"])


def _rank_halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for data, rows, bounds, offset in _parts(batch.column(1)):
            ranks = Ranks(data)
            chosen, first, last = _groups(data, bounds, ranks.of)
            if len(chosen):
                row = np.searchsorted(bounds, first, side="right") - 1
                shape = ((chosen - first) * LENGTH + last - first).astype(np.uint64)
                passage = _pair(ranks.of(first, last + LENGTH), shape)
                back = offset[row] - bounds[row]
                yield _ranked(ranks.half(chosen), passage, ids[rows[row]].astype(np.int64), first + back, last + back)


def _rank_wholes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank the strings asked for one by one; ``last`` tells whether an answer is wanted."""
    for batch in batches:
        ids, texts, asked = batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()
        for data, rows, bounds, offset in _parts(texts):
            ranks, at, docs, back, asks = Ranks(data), [], [], [], []
            for row, start, end, shift in zip(rows.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), offset.tolist()):
                for span in asked[row]:
                    own = np.arange(max(span["first"] - shift, 0), min(span["last"] - shift, end - start - LENGTH) + 1)
                    at.append(own + start)
                    docs.append(np.full(len(own), ids[row]))
                    back.append(np.full(len(own), shift - start))
                    asks.append(np.full(len(own), int(span["asks"])))
            if at and len(at := np.concatenate(at)):
                rank = ranks.whole(at)
                yield _ranked(rank, rank, np.concatenate(docs), at + np.concatenate(back), np.concatenate(asks))


def _compare(batches: Iterator[pa.RecordBatch], edges: bool) -> Iterator[pa.RecordBatch]:
    """Mark the rows whose passage occurs twice, given rows sorted by rank and passage.

    With ``edges``, rows of a rank with several different passages ask for a closer
    look; one row of each repeated passage takes part, to be compared with.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        rank = table["rank"].to_numpy()
        cut = int(np.searchsorted(rank, rank[-1])) if len(rank) else 0
        held = table.slice(cut)
        if cut:
            yield from _judge(table.slice(0, cut), edges)
    if held is not None and held.num_rows:
        yield from _judge(held, edges)


def _judge(table: pa.Table, edges: bool) -> Iterator[pa.RecordBatch]:
    rank, passage, known = (table[c].to_numpy() for c in ("rank", "passage", "known"))
    new_rank = np.concatenate([[True], rank[1:] != rank[:-1]])
    new_passage = new_rank | np.concatenate([[True], passage[1:] != passage[:-1]])
    group = np.cumsum(new_passage) - 1
    starts = np.flatnonzero(new_passage)
    repeated = ((np.diff(np.append(starts, len(rank))) > 1) | np.logical_or.reduceat(known, starts))[group]
    several = np.zeros(len(rank), dtype=bool)
    if edges:
        of_rank = np.cumsum(new_rank) - 1
        several = (np.bincount(of_rank, weights=new_passage) > 1)[of_rank] & new_passage
    keep = np.flatnonzero(repeated | several)
    if len(keep):
        yield pa.RecordBatch.from_arrays([table["doc_id"].to_numpy()[keep], table["first"].to_numpy()[keep],
                                          table["last"].to_numpy()[keep], repeated[keep], several[keep]],
                                         names=["doc_id", "first", "last", "repeated", "asks"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the spans from each text."""
    for batch in batches:
        sizes, removed, runs, digests, kept_texts = [], [], [], [], []
        for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
            body = (text.as_py() or "").encode()
            kept, at, n_runs, end = [], 0, 0, -1
            for span in sorted(spans or [], key=lambda s: s["first"]):
                if span["first"] > end:
                    kept.append(body[at : span["first"]])
                    n_runs += 1
                at = end = max(end, span["last"] + LENGTH)
            kept.append(body[max(at, 0) :])
            rest = b"".join(kept)
            sizes.append(len(body))
            removed.append(len(body) - len(rest))
            runs.append(n_runs)
            digests.append(hashlib.sha256(rest).hexdigest())
            kept_texts.append(rest)
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(runs, pa.int64()), pa.array(digests, pa.string()),
                                          pa.array(kept_texts, pa.binary())],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its size, what was removed, and the bytes kept.

    Removes every byte covered by a ``LENGTH``-byte string that also starts anywhere
    else, in the same text or another. Texts are UTF-8 bytes, null an empty text.
    Ids must be unique; rows with a null id are left out and other columns ignored. ``kept`` may cut
    through a character and is therefore binary.
    """
    # Both joins below shuffle the texts by id. Spark does so once if both plans are alike,
    # hence the filter, and columns that are renamed only where their names differ.
    named = [F.col(c) if c == name else F.col(c).alias(name) for c, name in ((id_col, "doc_id"), (text_col, "text"))]
    rows = docs.where(F.col(id_col).isNotNull()).select(*named)
    sort = lambda df: df.repartition("spread").sortWithinPartitions("rank", "passage")
    passages = saved(sort(rows.mapInArrow(_rank_halves, RANKED)).mapInArrow(lambda b: _compare(b, True), FOUND),
                     "repeated_passages")
    asked = passages.where("asks").groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last", (~F.col("repeated")).alias("asks"))).alias("spans"))
    single = rows.join(asked, "doc_id").select("doc_id", "text", "spans").mapInArrow(_rank_wholes, RANKED)
    edges = sort(single).mapInArrow(lambda b: _compare(b, False), FOUND).where("last = 1")
    spans = passages.where("repeated").select("doc_id", "first", "last").unionByName(
        edges.select("doc_id", "first", F.col("first").alias("last")))
    removed = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return rows.join(removed, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    ).withColumnRenamed("doc_id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut repeated passages out of all documents and describe what is left."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")
