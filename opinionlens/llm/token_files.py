"""Write documents as packed token-id files for training, and read them back.

Documents are dealt to files by range of their id and sorted, so the files in order
hold one stream of ids. A file has packed words (see ``word_packing``) first, then
the word count of every block, the documents' ids and lengths, and a trailer of
six 64-bit integers: format mark, blocks, documents, ids, words and 0.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinionlens.llm import shared_files, textscan, word_packing
from opinionlens.llm.tables import saved

MARK = 0x314B434150444B54
END_ID = 1
#: Distinct words whose ids a worker keeps; further words are encoded each time.
KEPT_WORDS = 800_000
SLICE_BYTES = 8 << 20
SHARD_SCHEMA = "path string, part int, n_docs long, n_ids long"
TOKENS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Token ids of white-space separated words, each distinct word encoded once.

    For lower-casing byte-level tokenizers that drop white space, never join text
    across it, and split letters from punctuation.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        self.known: dict[str, int] = {"": 1}
        #: Entry 0 is the end of a document, entry 1 nothing.
        self.ids = np.array([end_id], dtype=np.uint32)
        self.starts, self.lengths = np.zeros(2, np.int64), np.array([1, 0])

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words together, and the number of ids of each."""
        ids: list[list[int]] = [[]] * len(words)
        others = []
        tokenize, letters = self.tokenizer.model.tokenize, self.letters
        for i, word in enumerate(words):
            if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
                plain = word if word.isascii() else word.encode().decode("latin1").translate(letters)
                ids[i] = [t.id for t in tokenize(plain)]
            else:
                others.append(i)
        for i, found in zip(others, self.tokenizer.encode_batch([words[i] for i in others], add_special_tokens=False)):
            ids[i] = found.ids
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths

    def _entries(self, words: pa.Array) -> tuple[np.ndarray, tuple]:
        """Table entry of each word, and the table with new words added."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        entry = np.fromiter((self.known.get(w, -1) for w in distinct), np.int64, len(distinct))
        new = np.flatnonzero(entry < 0)
        table = self.ids, self.starts, self.lengths
        if len(new):
            fresh = [distinct[i] for i in new]
            ids, sizes = self._encode(fresh)
            entry[new] = len(self.starts) + np.arange(len(new))
            table = (np.concatenate([self.ids, ids]),
                     np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes]),
                     np.concatenate([self.lengths, sizes]))
            if len(self.known) + len(new) <= KEPT_WORDS:
                self.known.update(zip(fresh, entry[new].tolist()))
                self.ids, self.starts, self.lengths = table
        return entry[coded.indices.to_numpy(zero_copy_only=False)], table

    def _parts(self, words: pa.Array) -> pa.Array:
        """Each word as two: lower-cased letters, then the full stops and commas that
        follow them. Words that could read otherwise stay whole.

        So do words that lower-casing or normalising would end in a combining mark: marks
        and the punctuation behind them are encoded together."""
        bare = pc.ascii_rtrim(words, characters=".,")
        letters = pc.and_(pc.utf8_is_alpha(pc.utf8_normalize(bare, "NFC")), pc.invert(pc.match_substring(bare, "\u0130")))
        cut = pc.and_(letters, pc.not_equal(bare, words))
        tails = pc.if_else(cut, pc.replace_substring_regex(words, r"^[^.,]*", ""), "")
        heads = pc.if_else(letters, pc.ascii_lower(bare), words)
        return pa.concat_arrays([heads, tails])

    def stream(self, texts: pa.Array, end_rows: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the number of ids of each text."""
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        n = len(coded.dictionary)
        entry, (all_ids, starts, lengths) = self._entries(self._parts(coded.dictionary))
        at = coded.indices.to_numpy(zero_copy_only=False)
        sequence = np.stack([entry[:n][at], entry[n:][at]], axis=1).ravel()
        bounds = 2 * (np.asarray(split.offsets).astype(np.int64) - split.offsets[0].as_py())
        if end_rows:
            sequence = np.insert(sequence, bounds[1:], 0)
            bounds = bounds + np.arange(len(bounds))
        sizes = lengths[sequence]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(ends[-1]) + np.repeat(starts[sequence] - ends[:-1], sizes)
        return all_ids[at], np.diff(ends[bounds])


_ENCODERS: dict[tuple[str, int], WordEncoder] = {}


def _encoder(path: str, end_id: int) -> WordEncoder:
    if (path, end_id) not in _ENCODERS:
        _ENCODERS[path, end_id] = WordEncoder(path, end_id)
    return _ENCODERS[path, end_id]


def encode_texts(encoder: WordEncoder, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like ``stream``, in slices of bounded size; a long text spans several slices,
    all but its last adding to the length of an unfinished row (-1 marks those)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    data, offsets = textscan.flat_bytes(texts)
    for first, end in textscan.row_slices(offsets, SLICE_BYTES):
        if offsets[end] - offsets[first] <= SLICE_BYTES:
            yield encoder.stream(texts[first:end])
            continue
        body = data[offsets[first] : offsets[end]]
        for a, b in textscan.pieces(body):
            part = pa.array([body[a:b].tobytes()], pa.large_binary()).cast(pa.large_string())
            last = b == len(body)
            ids, sizes = encoder.stream(part, end_rows=last)
            yield ids, sizes if last else np.array([-1])


def _write_shard(rows: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int):
    encoder, part = _encoder(tokenizer, end_id), TaskContext.get().partitionId()
    path = stream = None
    waiting = np.zeros(0, np.uint32)
    blocks, docs, lengths, open_ids = [], [], [], 0
    n_ids = n_words = 0

    def put(ids: np.ndarray) -> None:
        nonlocal n_words
        words, counts = word_packing.pack(ids)
        stream.write(words.tobytes())
        blocks.append(counts)
        n_words += len(words)

    for batch in rows:
        if not batch.num_rows:
            continue
        if stream is None:
            path, stream = shared_files.create(folder, f"tokens-{part:06d}", ".ids")
        if batch.column(0).null_count:
            raise ValueError("a document without an id cannot be written")
        docs.append(batch.column(0).to_numpy())
        for ids, sizes in encode_texts(encoder, batch.column(1)):
            n_ids += len(ids)
            open_ids += len(ids)
            if sizes[-1] >= 0:
                sizes[0] += open_ids - sizes.sum()
                lengths.append(sizes)
                open_ids = 0
            waiting = np.concatenate([waiting, ids])
            whole = len(waiting) // word_packing.BLOCK * word_packing.BLOCK
            put(waiting[:whole])
            waiting = waiting[whole:]
    if stream is not None:
        put(waiting)
        counts, ids = np.concatenate(blocks), np.concatenate(docs)
        for values in (counts, ids, np.concatenate(lengths), [MARK, len(counts), len(ids), n_ids, n_words, 0]):
            stream.write(np.asarray(values, dtype=np.int64).tobytes())
        stream.close()
        yield pa.RecordBatch.from_pydict({"path": [path], "part": pa.array([part], pa.int32()),
                                          "n_docs": [len(ids)], "n_ids": [n_ids]})


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID, order: Sequence[str] = ()) -> DataFrame:
    """Write every document's ids, each followed by ``end_id``; return the list of files.

    Documents are written by the columns ``order``, by default by their id.
    A null text is an empty one. Repeated rows are written each time; rows with a
    null id are an error. Other columns are ignored. No documents give no files.
    """
    places = {f"place_{i}": F.col(c) for i, c in enumerate(order or [id_col])}
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       *[column.alias(name) for name, column in places.items()])
    ordered = rows.repartitionByRange(*places).sortWithinPartitions(*places).select("doc_id", "text")
    return saved(ordered.mapInArrow(lambda b: _write_shard(b, folder, tokenizer, end_id), SHARD_SCHEMA), "token_files_list")


def _read_shard(path: str, start: int) -> Iterator[dict[str, np.ndarray]]:
    with shared_files.open_read(path) as f:
        size = f.size()
        mark, n_blocks, n_docs, _, n_words, _ = np.frombuffer(f.read_at(48, size - 48), np.int64)
        if mark != MARK:
            raise ValueError(f"{path} is no token file")
        tail = np.frombuffer(f.read_at(8 * int(n_blocks + 2 * n_docs), 8 * int(n_words)), np.int64)
        block_words, doc_ids, lengths = np.split(tail, [n_blocks, n_blocks + n_docs])
        bounds = start + np.concatenate([[0], np.cumsum(lengths)])
        word_at = np.concatenate([[0], np.cumsum(block_words)])
        have, doc, crc, taken = np.zeros(0, np.uint32), 0, 0, 0
        for first in range(0, int(n_blocks), 256):
            last = min(first + 256, int(n_blocks))
            packed = f.read_at(8 * int(word_at[last] - word_at[first]), 8 * int(word_at[first]))
            have = word_packing.unpack(np.frombuffer(packed, np.uint64)).astype("<u4")
            used, done = 0, []
            while doc < n_docs:
                need = int(lengths[doc]) - taken
                here = min(need, len(have) - used)
                crc = zlib.crc32(have[used : used + here], crc)
                used, taken = used + here, taken + here
                if here < need:
                    break
                done.append(crc)
                doc, crc, taken = doc + 1, 0, 0
            mine = slice(doc - len(done), doc)
            yield {"doc_id": doc_ids[mine], "start": bounds[:-1][mine], "n_tokens": lengths[mine],
                   "ids_crc32": np.array(done, dtype=np.int64)}


def _read_shards(batches):
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for found in _read_shard(path, start):
                yield pa.RecordBatch.from_pydict(found)


def read_token_files(shards: DataFrame) -> DataFrame:
    """Per document of the listed files: where its ids start in the whole stream,
    their number and their CRC-32, unpacked from the files."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    placed = shards.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, shards.count())).mapInArrow(_read_shards, TOKENS_SCHEMA)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Write token files of ``docs`` in a new shared folder and describe each document in them."""
    folder = shared_files.new_folder(docs.sparkSession, "token_files")
    return read_token_files(write_token_files(docs, folder, tokenizer_path(), order=order))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and report what the files hold."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
