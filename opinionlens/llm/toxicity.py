"""Find toxic passages as maximum-scoring segments over token log-odds.

Tokens are whole words, and words cut to their first letters, so that inflected forms
share evidence. Scripts without spaces give runs of characters instead. Each token has the log-odds of toxic against clean labelled documents, drawn towards its
frequency in the whole corpus by a Dirichlet prior. One pass over a text finds all
maximal segments; extreme-value statistics turn segment scores into a document's
probability.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionlens.llm import textscan
from opinionlens.llm.tables import saved

#: A word gives itself and its first so many characters as tokens.
STEM = 5
#: In scripts without spaces, each character begins one token of each of these lengths.
RUNS = (2, 3)
#: Code points of those scripts: Thai to Tibetan, Burmese, Khmer, kana and ideographs. Korean
#: is among them because particles are written onto its words.
UNSPACED = ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1100, 0x11FF), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF),
            (0x2E80, 0x2FDF), (0x3005, 0x3007), (0x3040, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA9E0, 0xA9FF),
            (0xAA60, 0xAA7F), (0xAC00, 0xD7FF), (0xF900, 0xFAFF), (0xFF66, 0xFFDC), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF))
GAP, WORD, SINGLE = 0, 1, 2
#: Place among the counts of the number of documents.
DOCUMENTS = 0
#: Most labelled rows that a model is fitted on, chosen by hash.
LABELLED_ROWS = 60_000
#: One labelled row in so many is kept from the token counts, to fit the probability on.
CALIBRATION = 4
#: Weight of the corpus in a token's frequency, in documents.
PRIOR_DOCUMENTS = 20.0
#: Taken from every token's log-odds, so that clean text scores below zero.
DRIFT = 0.7
#: Clean documents of no evidence that the calibration assumes. They only count where labels are few.
ASSUMED_CLEAN = 10
#: Strength from which on more makes no difference: chance reaches it once in exp(12) texts.
SURE = 12.0
#: Texts with fewer words are judged like texts of this many.
SHORT = 100
KINDS = ("toxic", "clean", "everywhere")
SCORE_SCHEMA = ("doc_id long, strength double, "
                "passages array<struct<first_word: int, last_word: int, score: double>>")


@cache
def _kind_of_code() -> np.ndarray:
    """For each code point: between words, part of a word, or a token's beginning by itself."""
    kinds = np.full(0x200000, WORD, dtype=np.uint8)
    for code in range(0x20000):
        group = unicodedata.category(chr(code))
        if group[0] in "PZ" or group in ("Cc", "Sm", "Sc", "Sk"):
            kinds[code] = GAP
        elif group == "So":
            kinds[code] = SINGLE
    kinds[:128] = np.where(textscan.PUNCTUATION[:128], GAP, WORD)
    for first, last in UNSPACED:
        kinds[first : last + 1][kinds[first : last + 1] == WORD] = SINGLE
    return kinds


def _kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte belongs to."""
    kinds = _kind_of_code()[data]
    leads = np.flatnonzero(data >= 0xC0)
    first = data[leads]
    sizes = 2 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
    codes = first & (0x7F >> sizes)
    for k in range(1, 4):
        at = leads[sizes > k]
        codes[sizes > k] = codes[sizes > k] << 6 | data[np.minimum(at + k, len(data) - 1)] & 0x3F
    found = _kind_of_code()[codes]
    kinds[data >= 0x80] = WORD
    for k in range(4):
        at = leads[sizes > k] + k
        kinds[at[at < len(data)]] = found[sizes > k][at < len(data)]
    return kinds


def _hash_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, None]:
    """Two tokens for each word or single character, and the index of each text's first."""
    if not len(data):
        return np.zeros((0, 2), np.uint64), np.zeros(len(offsets), np.int64), None
    kinds, begins = _kinds(data), (data & 0xC0) != 0x80
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = kinds[1:] != kinds[:-1]
    edge[offsets] = True
    starts = np.flatnonzero((kinds == SINGLE) & begins | (kinds > GAP) & edge[:-1])
    edges = np.flatnonzero(edge)
    ends = edges[np.searchsorted(edges, starts, side="right")]
    characters = np.append(np.flatnonzero(begins), len(data))
    at, single = np.searchsorted(characters, starts), kinds[starts] == SINGLE

    def after(n: np.ndarray | int) -> np.ndarray:
        return np.minimum(ends, characters[np.minimum(at + n, len(characters) - 1)])

    hasher = textscan.SpanHasher(data, fold_case=True)
    tokens = np.stack([hasher(starts, np.where(single, after(RUNS[0]), ends)),
                       hasher(starts, after(np.where(single, RUNS[1], STEM))) + np.uint64(1)], axis=1)
    return tokens, np.searchsorted(starts, offsets), None


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, parts in textscan.text_parts(texts):
        tokens, bounds, _ = textscan.joined([_hash_tokens(*part) for part in parts])
        yield first, tokens.view(np.int64), bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of toxic, clean and all documents with each token; a null token stands for any document."""
    for batch in batches:
        label = np.nan_to_num(batch.column(1).to_numpy(zero_copy_only=False).astype(float), nan=-1)
        for first, tokens, bounds in _tokens(batch.column(0)):
            n = len(bounds) - 1
            coded = pa.array(tokens.ravel()).dictionary_encode()
            size = max(1, len(coded.dictionary))
            rows = np.repeat(np.arange(n), np.diff(bounds) * tokens.shape[1])
            rows, own = np.divmod(np.unique(rows * size + coded.indices.to_numpy()), size)
            labels = label[first : first + n]
            counts = [np.append(np.bincount(own[used[rows]], minlength=len(coded.dictionary)), used.sum())
                      for used in (labels == 1, labels == 0, np.ones(n, dtype=bool))]
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([coded.dictionary, pa.nulls(1, pa.int64())]),
                                              *(pa.array(c, pa.int64()) for c in counts)], names=["token", *KINDS])


def log_odds(toxic: np.ndarray, clean: np.ndarray, everywhere: np.ndarray) -> np.ndarray:
    """Log-odds of each token from the numbers of documents holding it.

    The prior expects the token's share of all documents in both kinds. Counts are
    first moved towards that by a standard error, so that chance meetings of rare
    tokens and labelled documents carry no weight.
    """
    expected = (everywhere + 0.1) / (everywhere[DOCUMENTS] + 1)

    def share(counts: np.ndarray) -> np.ndarray:
        usual = expected * counts[DOCUMENTS]
        sure = np.where(counts > usual, np.maximum(counts - np.sqrt(counts), usual), np.minimum(counts + np.sqrt(usual), usual))
        return (sure + PRIOR_DOCUMENTS * expected) / (counts[DOCUMENTS] + PRIOR_DOCUMENTS)

    return np.log(share(toxic)) - np.log(share(clean))


def _decay(scores: np.ndarray, frequency: np.ndarray) -> float:
    """The positive root of sum(frequency * exp(root * score)) = 1, at most 20."""
    if not (frequency @ scores < 0 < scores[frequency > 0].max(initial=-1)):
        return 1.0
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        with np.errstate(over="ignore"):
            low, high = (middle, high) if frequency @ np.exp(middle * scores) < 1 else (low, middle)
    return high


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)``, in linear time.

    Runs of positive scores join while the joined segment beats both of its parts.
    """
    positive = scores > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], positive, [False]])))
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, end, last one with a lower start
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        low, high, at = sums[start], sums[end], len(found) - 1
        while True:
            while at >= 0 and found[at][0] >= low:
                at = found[at][4]
            if at < 0 or found[at][1] >= high:
                found.append((low, high, start, end, at))
                break
            low, _, start, _, before = found[at]
            del found[at:]
            at = before
    return [(start, end - 1, high - low) for low, high, start, end, _ in found]


def _telling(scores: np.ndarray) -> np.ndarray:
    """Of each word's log-odds, those further from zero: its own where it is well known, else its stem's."""
    return np.where(np.abs(scores[:, 0]) >= np.abs(scores[:, 1]), scores[:, 0], scores[:, 1])


def _score(batches: Iterator[pa.RecordBatch], known: np.ndarray, scores: np.ndarray, decay: float) -> Iterator[pa.RecordBatch]:
    """Score texts by the log-odds of the sorted ``known`` tokens; others have none."""
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))
    for batch in batches:
        strength, passages = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
        for first, tokens, bounds in _tokens(batch.column(1)):
            at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
            values = _telling(np.where(known[at] == tokens, scores[at], 0.0)) - DRIFT
            # The best of a clean text's n tokens reaches decay * score of about log(n) by chance.
            chance = np.log(np.maximum(np.diff(bounds), SHORT))
            strength[first : first + len(chance)] = -chance
            high = np.concatenate([[0], np.cumsum(values > 0)])
            for row in np.flatnonzero(high[bounds[1:]] > high[bounds[:-1]]):
                segments = maximal_segments(values[bounds[row] : bounds[row + 1]])
                strength[first + row] += np.logaddexp.reduce([0.0] + [decay * s for *_, s in segments])
                passages[first + row] = [{"first_word": a, "last_word": b, "score": s} for a, b, s in segments
                                         if decay * s > chance[row]]
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(strength), pa.array(passages, kind)],
                                         names=["doc_id", "strength", "passages"])


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly penalised logistic fit, by Newton's method."""
    design, weights = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (p - y) + 0.1 * weights
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), slope)
        weights -= step / max(1.0, 2 * np.abs(step).max())  # short steps, for a start far off
    return float(weights[0]), float(weights[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``score`` in [0, 1] and the significant ``passages``.

    ``labels`` has columns doc_id and toxic (0, 1 or null); at most
    ``LABELLED_ROWS`` of them train the model, while token frequencies come from all
    documents. Null and empty texts have no passages. Without labels of both kinds
    every score is 0. Repeated rows get equal scores; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS))
    chosen = F.broadcast(saved(chosen.dropDuplicates(["doc_id"]), "toxicity_labels"))  # bounded by LABELLED_ROWS
    fitted = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CALIBRATION)) == 0
    counted = (rows.join(chosen.where(~fitted), "doc_id", "left").select("text", "label")
               .mapInArrow(_count, "token long, toxic long, clean long, everywhere long")
               .groupBy("token").agg(*(F.sum(kind).alias(kind) for kind in KINDS)))
    # Only tokens of labelled documents have evidence, so LABELLED_ROWS bounds what is collected.
    table = counted.where("token is null or toxic + clean > 0").toArrow().sort_by("token")
    table = pa.concat_tables([table.slice(max(0, len(table) - 1)), table.slice(0, max(0, len(table) - 1))])  # documents first
    counts = np.stack([table[kind].to_numpy().astype(float) for kind in KINDS])
    known = table["token"].slice(1).to_numpy()
    if not (len(known) and counts[0].any() and counts[1].any()):
        return rows.select("doc_id", F.lit(0.0).alias("score"),
                           F.lit(None).cast(SCORE_SCHEMA.split("passages ")[1]).alias("passages"))
    scores, usual = (np.delete(values, DOCUMENTS) for values in (log_odds(*counts), counts[2]))
    decay = _decay(scores - DRIFT, usual / usual.sum())
    measured = (rows.join(chosen.where(fitted), "doc_id").select("doc_id", "text")
                .mapInArrow(lambda b: _score(b, known, scores, decay), SCORE_SCHEMA)
                .join(chosen, "doc_id").select("strength", "label").toPandas())
    # As many clean documents whose best passage is just what chance gives: without further evidence, a text is clean.
    strength = np.append(measured["strength"].clip(upper=SURE).to_numpy(), np.zeros(ASSUMED_CLEAN))
    base, slope = _logistic(strength, np.append(measured["label"].to_numpy(dtype=float), np.zeros(ASSUMED_CLEAN)))
    slope = max(slope, 0.0)  # a few misleading labels must not make the cleanest texts the most toxic
    found = rows.mapInArrow(lambda b: _score(b, known, scores, decay), SCORE_SCHEMA)
    return found.select("doc_id", (1 / (1 + F.exp(-(F.lit(base) + F.lit(slope) * F.least("strength", F.lit(SURE)))))).alias("score"),
                        "passages")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that saw four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         F.size(F.coalesce("passages", F.array())).alias("n_passages"))
