"""Find secrets in texts: exact patterns, and strings with windows of high entropy.

Patterns find assigned passwords, access keys and long hexadecimal strings. Any other
long run of key characters is a candidate. A window slides over it while the counts of
its characters, and with them its Shannon entropy, are kept up to date; a candidate is
reported when its highest entropy reaches the threshold of its character class and no
allowed form explains it. All of it is built-in Spark expressions on single rows, so no
text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Pattern(NamedTuple):
    """A kind of secret: the pattern, and the group whose length has a minimum."""
    kind: str
    regex: str
    group: int
    least: int


PATTERNS = (
    Pattern("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Pattern("access", "AKIA[A-Z0-9]+", 0, 16),
    Pattern("hex", "(?<![0-9a-f])[0-9a-f]{32,}+", 0, 32),
)
ENTROPY = "entropy"

WINDOW = 20
KEY_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-"
CANDIDATE = f"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{{{WINDOW},}}+"


class CharacterClass(NamedTuple):
    """Candidates made of these characters alone, and the bits a character that make them secrets."""
    regex: str
    bits: float


#: Tried in this order. Random strings of a class reach these values in most windows; ordered ones,
#: such as counters and repeated syllables, do not.
CLASSES = (
    CharacterClass("[0-9A-Fa-f]+", 3.0),
    CharacterClass("[0-9a-z]+|[0-9A-Z]+", 3.4),
    CharacterClass("[A-Za-z0-9_-]+", 3.7),
)

#: Forms of candidates that are no secrets: words and numbers joined by dashes and underscores, each
#: word with at most four digits behind it; and universally unique identifiers, which are no keys.
ALLOWED = (
    "[_-]*+(?:(?:[A-Za-z]++[0-9]{0,4}+|[0-9]++)(?:[_-]++|$))++",
    "[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}",
)


def located(text: Column, regex: str) -> Column:
    """Matches of ``regex`` in order, as structs of value, start and end in code points.

    The texts between the matches give their places.
    """
    matches = F.regexp_extract_all(text, F.lit(regex), F.lit(0))
    gaps = F.transform(F.split(text, regex, -1), F.length)
    pairs = F.filter(F.arrays_zip(matches.alias("value"), gaps.alias("gap")), lambda m: m["value"].isNotNull())
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<value:string,start:int,end:int>>").alias("found"))

    def place(done: Column, m: Column) -> Column:
        begin = done["end"] + m["gap"]
        end = begin + F.length(m["value"])
        span = F.struct(m["value"].alias("value"), begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("end"), F.concat(done["found"], F.array(span)).alias("found"))

    return F.when(text.rlike(regex), F.aggregate(pairs, start, place, lambda done: done["found"])).otherwise(
        F.array().cast("array<struct<value:string,start:int,end:int>>"))


def highest_entropy(value: Column, window: int = WINDOW, alphabet: str = KEY_CHARACTERS) -> Column:
    """The greatest Shannon entropy, in bits a character, of any ``window`` characters in a
    row. Null when ``value`` is shorter.

    A step takes one character out of the window and one in. Only the terms of these two
    change, so the entropy follows from the one before.
    """
    terms = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(window + 2)])
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c))
    none = F.array_repeat(F.lit(0), len(alphabet) + 1)
    start = F.struct(none.alias("counts"), F.lit(0.0).alias("sum"), F.lit(None).cast("double").alias("least"), F.lit(0).alias("n"))
    steps = F.arrays_zip(codes.alias("new"), F.concat(F.array_repeat(F.lit(-1), window), codes).alias("old"))

    def slide(s: Column, step: Column) -> Column:
        new, old = step["new"], step["old"]
        had = F.get(s["counts"], old)  # null while the window fills
        left = s["sum"] + F.coalesce(F.get(terms, had - 1) - F.get(terms, had), F.lit(0.0))
        has = F.get(s["counts"], new) - F.when(new == old, 1).otherwise(0)
        total = left + F.get(terms, has + 1) - F.get(terms, has)
        counts = F.transform(s["counts"], lambda c, i: c + F.when(i == new, 1).otherwise(0) - F.when(i == old, 1).otherwise(0))
        full = s["n"] + 1 >= window
        return F.struct(counts.alias("counts"), total.alias("sum"),
                        F.when(full, F.least(s["least"], total)).alias("least"), (s["n"] + 1).alias("n"))

    # arrays_zip pads the shorter list; the steps after the last character are cut off.
    return F.aggregate(F.slice(steps, F.lit(1), F.size(codes)), start, slide, lambda s: F.lit(log2(window)) - s["least"] / window)


def _is_secret(value: Column, allowed: Sequence[str]) -> Column:
    bits = F.lit(None).cast("double")
    for kind in reversed(CLASSES):
        bits = F.when(value.rlike(f"^(?:{kind.regex})$"), F.lit(kind.bits)).otherwise(bits)
    plain = F.lit(False)
    for form in allowed:
        plain = plain | value.rlike(f"^(?:{form})$")
    return F.when(plain, F.lit(False)).otherwise(highest_entropy(value) >= bits)


def _written(spans: Column) -> Column:
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["kind"], s["end"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Per row: the number of finds of each pattern, these as ``base``, and ``spans`` with
    the strings of high entropy that overlap none of them.

    Spans are written ``kind:start:end`` in code points, end exclusive, by start and kind.
    ``allowed`` lists forms that are never reported for their entropy alone. A null text is
    empty and has no finds. Repeated rows stay repeated; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    text = F.col("text")

    def kept(p: Pattern, rank: int) -> Column:
        size = lambda v: F.length(F.regexp_extract(v, p.regex, p.group) if p.group else v)
        return F.transform(F.filter(located(text, p.regex), lambda m: size(m["value"]) >= p.least), lambda m: F.struct(
            F.lit(rank).alias("rank"), F.lit(p.kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    found = rows.select("id", *[kept(p, i).alias(p.kind) for i, p in enumerate(PATTERNS)], located(text, CANDIDATE).alias("candidates"))
    found = found.select("*", F.concat(*[p.kind for p in PATTERNS]).alias("known"))
    free = F.filter("candidates", lambda c: ~F.exists("known", lambda b: (b["start"] < c["end"]) & (b["end"] > c["start"])))
    added = F.transform(F.filter(free, lambda c: _is_secret(c["value"], allowed)), lambda c: F.struct(
        F.lit(len(PATTERNS)).alias("rank"), F.lit(ENTROPY).alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return found.select(
        F.col("id").alias(id_col), *[F.size(p.kind).cast("long").alias(f"n_{p.kind}") for p in PATTERNS],
        _written(F.col("known")).alias("base"), _written(F.concat("known", added)).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", *(f"n_{p.kind}" for p in PATTERNS), F.sha2("base", 256).alias("base_sha256"), "spans")
