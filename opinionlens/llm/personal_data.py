"""Find personal data with exact patterns and a skip-chain conditional random field.

Patterns find e-mail and IP addresses, card and phone numbers. Other strings that
could be such data, like a phone number without its country code, are nodes of a
random field together with the patterns' finds. Neighbours in a text share one
potential, and distant strings with similar digits or the same name another. The
word before a string speaks for or against it, as learned from all documents: in
"invoice 5550142" the number stays what it is, though a phone number ends in it.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
#: Log-potentials. The patterns' silence about a string speaks against personal data, more than
#: the word before it and its neighbours can speak for it. Equal labels on strings with the same
#: digits or name outweigh silence, on numbers that only end alike they need the word's support.
#: These are stated because texts without marked personal data cannot teach them.
SILENCE, SAME, ALIKE = -3.0, 4.0, 2.0
WORD_LIMIT, CHAIN_LIMIT = 2.0, 0.1
#: Words are counted by hash, so that the counts have a fixed size.
WORD_HASHES = 1 << 12
#: Numbers are similar if their last digits are equal. One is the other without country and area
#: code if it lacks at most so many digits.
TAIL, CODE_DIGITS = 7, 4
ROUNDS = 10
#: Messages computed at once.
MESSAGES = 1 << 16

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
HOST = re.compile(r"[A-Za-z0-9-]+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9](?:[\x20().-]{0,3}[0-9])+")
DIGIT = re.compile("[0-9]")
WORD = re.compile(r"[^\W\d_]+")
WORD_REACH = 24


class Span(NamedTuple):
    kind: int
    start: int
    end: int


class Mention(NamedTuple):
    """A string that is or could be personal data.

    ``value`` is its name or digits, without leading zeros; ``size`` counts all its
    digits. ``word`` is the hash of the word before it.
    """
    start: int
    end: int
    label: int
    value: str
    size: int
    word: int

    @property
    def key(self) -> str:
        return self.value if self.value.startswith("@") else self.value[-TAIL:]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _mails(text: str) -> Iterator[tuple[int, int, bool]]:
    """Start and end of each name@host, and whether the host has a domain."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) or HOST.match(text, at + 1)
        if start < at and found:
            whole = "." in found[0]
            yield start, found.end(), whole
            done = found.end() if whole else done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start."""
    found = [Span(0, start, end) for start, end, whole in _mails(text) if whole]
    if not DIGIT.search(text):
        return found
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(Span(1, *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(Span(2, *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(Span(3, *m.span()))
    return found


def _mention(text: str, start: int, end: int, label: int, is_name: bool) -> Mention:
    before = WORD.findall(text, max(0, start - WORD_REACH), start)
    word = zlib.crc32(before[-1].lower().encode("utf-8", "replace")) % WORD_HASHES if before else -1
    if is_name:
        return Mention(start, end, label, "@" + text[start:end].split("@")[0].lower(), 0, word)
    digits = re.sub("[^0-9]", "", text[start:end])
    return Mention(start, end, label, digits.lstrip("0"), len(digits), word)


def mentions(text: str, base: list[Span]) -> list[Mention]:
    """Nodes of the field in text order: the patterns' finds and similar strings."""
    out = [_mention(text, start, end, kind, kind == 0) for kind, start, end in base]
    others = [(start, end, True) for start, end, whole in _mails(text) if not whole]
    others += [(*m.span(), False) for m in NUMBER.finditer(text) if TAIL <= sum(map(str.isdigit, m[0])) <= 19]
    covered = sorted((start, end) for _, start, end in base)
    at = 0
    for start, end, is_name in sorted(others):
        while at < len(covered) and covered[at][1] <= start:
            at += 1
        if at == len(covered) or covered[at][0] >= end:
            out.append(_mention(text, start, end, NONE, is_name))
    return sorted(out)


def _agreement(a: Mention, b: Mention) -> float:
    """Log-potential of equal labels on two mentions with the same key."""
    long, short = sorted((a.value, b.value), key=len, reverse=True)
    return SAME if long.endswith(short) and len(long) - len(short) <= CODE_DIGITS else ALIKE


def _skips(nodes: list[Mention]) -> dict[tuple[int, int], float]:
    """Similar strings: each with the one before it, and with the first and the first known one of its key."""
    last: dict[str, int] = {}
    first: dict[str, int] = {}
    known: dict[str, int] = {}
    for i, node in enumerate(nodes):
        first.setdefault(node.key, i)
        if node.label != NONE:
            known.setdefault(node.key, i)
    skips = {}
    for i, node in enumerate(nodes):
        for other in (last.get(node.key, i), first[node.key], known.get(node.key, i)):
            if other != i:
                skips[min(i, other), max(i, other)] = _agreement(node, nodes[other])
        last[node.key] = i
    return skips


def _own(node: Mention, words: np.ndarray) -> np.ndarray:
    """Log-potentials of a mention's labels by itself."""
    if node.label != NONE:
        return np.where(np.arange(NONE + 1) == node.label, 0.0, -50.0)
    possible = (node.size == 0, False, 13 <= node.size <= 19, TAIL <= node.size <= 15)
    return np.append(np.where(possible, SILENCE + words[node.word], -50.0), 0.0)


def label_mentions(nodes: list[Mention], words: np.ndarray, chain: np.ndarray) -> np.ndarray:
    """Probabilities of each node's labels, by loopy message passing.

    ``words`` holds what each hashed word before a mention says for each kind, its last
    row being for no word; ``chain`` holds the log-potentials of neighbours' labels.
    The patterns' finds keep their label.
    """
    own = np.stack([_own(n, words) for n in nodes])
    skips = _skips(nodes)
    links = np.array([(i, i + 1) for i in range(len(nodes) - 1)] + list(skips), dtype=np.int64).reshape(-1, 2)
    source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
    tables = np.stack([chain, chain.T, SAME * np.eye(NONE + 1), ALIKE * np.eye(NONE + 1)])
    similar = [2 if weight == SAME else 3 for weight in skips.values()]
    table = np.array([0] * (len(nodes) - 1) + similar + [1] * (len(nodes) - 1) + similar, dtype=np.int64)
    back = np.roll(np.arange(len(source)), len(links))
    sent = np.zeros((len(source), NONE + 1))
    belief = own
    for _ in range(ROUNDS):
        fresh = np.empty_like(sent)
        for part in (slice(k, k + MESSAGES) for k in range(0, len(source), MESSAGES)):
            heard = belief[source[part]] - sent[back[part]]
            fresh[part] = np.logaddexp.reduce(heard[:, :, None] + tables[table[part]], axis=1)
        fresh -= fresh.max(axis=1, keepdims=True)
        moved = np.abs(fresh - sent).max(initial=0)
        sent = (sent + fresh) / 2  # damped, so that loops settle
        belief = own.copy()
        np.add.at(belief, target, sent)
        if moved < 1e-3:
            break
    belief = np.exp(belief - belief.max(axis=1, keepdims=True))
    return belief / belief.sum(axis=1, keepdims=True)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count labels by the word before them, and pairs of neighbours' labels (word -2)."""
    counts: dict[tuple[int, int, int], int] = defaultdict(int)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            nodes = mentions(text or "", base_spans(text or ""))
            for node in nodes:
                counts[node.word, node.label, -1] += 1
            for a, b in zip(nodes, nodes[1:]):
                counts[-2, a.label, b.label] += 1
    if counts:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip([*zip(*counts), counts.values()], (pa.int32(), pa.int32(), pa.int32(), pa.int64()))],
            names=["word", "label", "next", "n"])


def _potentials(counted: list[tuple[int, int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """What words before a mention say for each kind, and the potentials of neighbours' labels."""
    chain, seen = np.ones((NONE + 1, NONE + 1)), np.zeros((WORD_HASHES + 1, NONE + 1))
    for word, label, following, n in counted:
        if following >= 0:
            chain[label, following] += n
        else:
            seen[word, label] += n
    # Ten more mentions after each word, labelled like all mentions, keep rare words from deciding.
    usual = (seen.sum(axis=0) + 1) / (seen.sum() + NONE + 1)
    share = np.log((seen + 10 * usual) / usual)
    words = np.clip(share[:, :NONE] - share[:, NONE:], -WORD_LIMIT, WORD_LIMIT)
    expected = chain.sum(1, keepdims=True) * chain.sum(0, keepdims=True) / chain.sum()
    return words, np.clip(np.log(chain / expected), -CHAIN_LIMIT, CHAIN_LIMIT)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{start}:{end}" for k, start, end in sorted(spans))


def _find(batches: Iterator[pa.RecordBatch], words: np.ndarray, chain: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1).to_pylist():
            text = text or ""
            base = base_spans(text)
            spans = list(base)
            nodes = mentions(text, base) if base else []
            known = {n.key for n in nodes if n.label != NONE}
            # Without a similar string that the patterns know, silence outweighs all other potentials.
            if any(n.label == NONE and n.key in known for n in nodes):
                chances = label_mentions(nodes, words, chain)
                spans += [Span(int(p.argmax()), n.start, n.end) for n, p in zip(nodes, chances)
                          if n.label == NONE and p.argmax() != NONE]
            count = np.bincount([s.kind for s in base], minlength=NONE).tolist()
            rows.append((*count, _written(base), _written(spans)))
        columns = list(zip(*rows)) or [[]] * (NONE + 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0)] + [pa.array(c, pa.int64()) for c in columns[:NONE]] + [pa.array(c, pa.string()) for c in columns[NONE:]],
            names=["doc_id", *(f"n_{k}" for k in KINDS), "base", "spans"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: how many strings of each kind the patterns found, those as
    ``base``, and ``spans`` with the field's additions.

    Spans are written ``kind:start:end`` in code points, end exclusive, by kind and
    start. Null and empty texts have none. Repeated rows get equal results; other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counts = rows.select("text").mapInArrow(_count, "word int, label int, next int, n long")
    words, chain = _potentials([tuple(r) for r in counts.groupBy("word", "label", "next").agg(F.sum("n")).collect()])
    kinds = ", ".join(f"n_{k} long" for k in KINDS)
    return rows.mapInArrow(lambda b: _find(b, words, chain), f"doc_id long, {kinds}, base string, spans string"
                           ).withColumnRenamed("doc_id", id_col)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")
