"""Find benchmark items in documents, also with numbers, names and units replaced.

Texts become templates: numbers, capitalised words and units turn into typed placeholders.
Windows of templates meet in a hash join. Where the words behind the placeholders
differ, they must do so consistently, each value always replaced by the same other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinionlens.llm import textscan
from opinionlens.llm.tables import saved

WINDOW = 8
#: Templates' windows grow until they hold so many words that are no placeholders.
PLAIN_WORDS = 4
#: Share of an item's windows that a document must hold.
COVERAGE = 0.4
#: So many windows in a row, 50 words, are a leak whatever their share of the item.
LONG_RUN = 43
#: Documents' windows are looked up in a bit table of this fixed size before the join.
FILTER_BITS = 1 << 24

UNITS = (
    "mm cm m km inch inches ft feet yard yards mile miles mg g kg gram grams ounce ounces lb lbs pound pounds ton tons "
    "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week "
    "weeks month months year years cent cents dollar dollars euro euros usd eur percent degree degrees"
).split()
NUMBER, NAME, UNIT = 1, 2, 3
WINDOW_SCHEMA = "id long, at int, window long, slots array<long>, n_windows int, n_words int"


def _unit_hashes() -> np.ndarray:
    return np.concatenate([hashes for _, hashes, *_ in textscan.words(pa.array([" ".join(UNITS)]))])


def _kinds(hasher, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number and name marks: words beginning with a digit, and capitalised words.

    A sentence's first word counts as a name too: whether it is one cannot depend on
    the text around it, or an item would look different inside a document.
    """
    first = data[starts]
    name = (first >= 65) & (first <= 90)
    return np.where((first >= 48) & (first <= 57), NUMBER, np.where(name, NAME, 0)).astype(np.int8)


def _spans(hashes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends to the hashes of those runs of words."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * textscan.powers(textscan.BASE, len(hashes)), dtype=np.uint64)])
    back = textscan.powers(textscan.BASE_INVERSE, len(hashes) + 1)
    return lambda starts, ends: textscan.mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def _windows(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None, short: list[int]) -> Iterator[pa.RecordBatch]:
    """Windows of each text, word for word and as templates where they differ.

    Without ``wanted`` the texts are items: one shorter than a window is one window,
    and places whose template has too few plain words are left out if others remain.
    Otherwise they are documents, which also give windows of the ``short`` lengths.
    """
    units = _unit_hashes()
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, hashes, bounds, kinds in textscan.words(batch.column(1), textscan.PUNCTUATION, _kinds):
            begins = bounds[:-1][np.diff(bounds) > 0]
            after_number = np.zeros(len(kinds), dtype=bool)
            after_number[1:] = kinds[:-1] == NUMBER
            after_number[begins] = False
            at = np.flatnonzero(after_number)
            kinds[at[np.isin(hashes[at], units)]] = UNIT
            word_for_word, template = _spans(hashes), _spans(np.where(kinds > 0, kinds.astype(np.uint64), hashes))

            rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            text_begin, text_end = bounds[rows], bounds[rows + 1]
            slots = np.concatenate([[0], np.cumsum(kinds > 0)])
            plain = np.append(np.flatnonzero(kinds == 0), np.full(PLAIN_WORDS, len(kinds)))  # places of plain words
            start = np.arange(len(kinds))
            enough = plain[start - slots[:-1] + PLAIN_WORDS - 1] + 1  # end of the shortest run with enough of them
            for width in [WINDOW, *short]:
                size = np.minimum(width, text_end - text_begin) if wanted is None else width
                end = start + size
                fits = end <= text_end
                wide = np.where(size == WINDOW, np.maximum(end, enough), end)
                general = fits & (enough <= wide) & (wide <= text_end)
                if wanted is None:
                    some = np.bincount(rows[general], minlength=len(bounds) - 1) > 0
                    fits &= general | ~some[rows]
                n_windows = np.bincount(rows[fits], minlength=len(bounds) - 1)
                general &= slots[np.minimum(wide, len(kinds))] > slots[:-1]
                for is_template, use, ends, span in ((False, fits, end, word_for_word), (True, general, wide, template)):
                    keep = np.flatnonzero(use)
                    windows = span(keep, ends[keep])
                    if wanted is not None:
                        bit = windows % np.uint64(FILTER_BITS)
                        known = (wanted[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
                        keep, windows = keep[known], windows[known]
                    value = hashes.view(np.int64)
                    for part in range(0, len(keep), 50_000):
                        k = keep[part : part + 50_000]
                        # From a placeholder on, one width is enough: later windows hold the other values.
                        until = np.where(kinds[k] > 0, np.minimum(ends[k], k + WINDOW), ends[k])
                        filled = [value[a:b][kinds[a:b] > 0] if is_template else None for a, b in zip(k, until)]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(ids[first + rows[k]], pa.int64()), pa.array(k - text_begin[k], pa.int32()),
                            pa.array(windows[part : part + 50_000].view(np.int64)), pa.array(filled, pa.list_(pa.int64())),
                            pa.array(n_windows[rows[k]], pa.int32()), pa.array((text_end - text_begin)[k], pa.int32())],
                            names=["id", "at", "window", "slots", "n_windows", "n_words"])


def _bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(FILTER_BITS, dtype=bool)
    for batch in batches:
        table[batch.column(0).to_numpy().view(np.uint64) % np.uint64(FILTER_BITS)] = True
    if table.any():
        yield pa.RecordBatch.from_pydict({"bits": [np.packbits(table, bitorder="little").tobytes()]})


def rare_places(items: DataFrame, found: DataFrame) -> DataFrame:
    """Windows of each item of which every document that leaks it holds at least one.

    A document with ``COVERAGE`` of an item's places misses too few to miss all but
    the most frequent ones, and ``LONG_RUN`` places in a row include the rarest of
    them. Wording that many texts share is thus left out wherever an item has other words.
    """
    counts = found.groupBy("window").agg(F.count("*").alias("n"))
    item = ("id", "n_windows")
    places = items.join(counts, "window", "left").groupBy(*item, "at").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.collect_set("window").alias("windows"))
    run = Window.partitionBy(*item).orderBy("at").rangeBetween(0, LONG_RUN - 1)
    ranked = places.select(
        *item, "at", "windows", F.row_number().over(Window.partitionBy(*item).orderBy("n", "at")).alias("rank"),
        F.when(F.count("*").over(run) == LONG_RUN, F.min(F.struct("n", "at")).over(run)["at"]).alias("rarest"))
    of_coverage = ranked.where(F.col("rank") <= (1 - COVERAGE) * F.col("n_windows") + 1.001)
    of_runs = ranked.join(ranked.select(*item, F.col("rarest").alias("at")).distinct(), [*item, "at"], "left_semi")
    return of_coverage.unionByName(of_runs).select(F.col("id").alias("item"), F.explode("windows").alias("window")).distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id") -> DataFrame:
    """Documents that hold ``COVERAGE`` of a benchmark item's windows, or ``LONG_RUN`` in a row.

    Returns the document's id, the item's id, ``coverage`` and ``altered``, whether
    some windows match only as templates. Null, empty and wordless texts match
    nothing; an item shorter than one window is looked for as a whole. Rows with a null
    id are left out. Repeated rows count once; other columns are ignored.
    """
    def texts(df: DataFrame, key: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text_col).alias("text"))

    items = saved(texts(benchmark, item_col).mapInArrow(lambda b: _windows(b, None, []), WINDOW_SCHEMA), "benchmark_windows")
    parts = items.select("window").mapInArrow(_bits, "bits binary").toLocalIterator()
    wanted = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for (part,) in parts:
        wanted |= np.frombuffer(part, np.uint8)
    short = [n for (n,) in items.where(F.col("n_words") < WINDOW).select("n_words").distinct().collect()]
    found = saved(texts(docs, id_col).mapInArrow(lambda b: _windows(b, wanted, short), WINDOW_SCHEMA), "document_windows")

    # Only documents that hold one of an item's rare windows are compared with all of it.
    likely = found.select("id", "window").join(rare_places(items, found), "window").select("id", "item").distinct()
    asked = likely.join(items.select(F.col("id").alias("item"), "at", "window", "slots", "n_windows"), "item")
    met = asked.join(found.select("id", F.col("at").alias("doc_at"), "window", F.col("slots").alias("doc_slots")), ["id", "window"])
    # Along one alignment of document and item, values must map one to one.
    aligned = met.groupBy("id", "item", "n_windows", (F.col("doc_at") - F.col("at")).alias("shift")).agg(
        F.collect_set("at").alias("all_at"), F.collect_set(F.when(F.col("slots").isNull(), F.col("at"))).alias("plain_at"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(F.col("slots").alias("item"), F.col("doc_slots").alias("doc"))))).alias("pairs"))
    distinct = lambda side: F.size(F.array_distinct(F.transform("pairs", lambda p: p[side])))
    consistent = (distinct("item") == F.size("pairs")) & (distinct("doc") == F.size("pairs"))
    covered = aligned.withColumn("held", F.when(consistent, F.col("all_at")).otherwise(F.col("plain_at")))
    in_order = F.array_sort("held")
    gaps = F.zip_with(in_order, F.slice(in_order, LONG_RUN, F.size("held")), lambda first, last: last - first)
    covered = covered.withColumn("long", F.array_contains(gaps, LONG_RUN - 1))
    size = lambda column: F.size(F.array_distinct(F.flatten(F.collect_list(column))))
    whole = covered.groupBy("id", "item", "n_windows").agg(size("held").alias("held"), size("plain_at").alias("plain"),
                                                        F.max(F.coalesce("long", F.lit(False))).alias("long"))
    return whole.where((F.col("held") >= F.lit(COVERAGE) * F.col("n_windows")) | F.col("long")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), (F.col("held") / F.col("n_windows")).alias("coverage"),
        (F.col("held") > F.col("plain")).alias("altered"))


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
