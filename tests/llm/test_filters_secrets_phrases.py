"""The filter audit, the secret scan and phrase mining, against plain readings of small rows."""

import re
from collections import Counter
from math import log2
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pytest
from opinionlens.llm import filter_audit, secrets
from pyspark.sql import functions as F
from tests.compare import assert_same

DOCS = "doc_id long, text string, lang string, failed string, n int"


def documents(spark, rows):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "clash", 1) for i, t, lang in rows], DOCS)


# ------------------------------------------------------------------ filters

@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_filter_interactions_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    for t in ("documents", "labels"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    assert_same(filter_audit.filter_interactions(spark, data_dir), con, filter_audit.FILTER_INTERACTIONS_SQL)


def test_each_document_fails_its_filters(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(1, long, "en"), (2, f"\t{long}\x0b", None), (3, long, "en"), (4, " ".join(["W"] + ["w"] * 250), "en"), (5, None, None),
            (6, "", "de"), (7, "a & B", "de"), (7, "a & B", "de"), (8, f"{long} joined", "en"), (9, "É" * 40, "")]
    found = sorted((r.doc_id, r.part, r.failed) for r in filter_audit.failed_filters(documents(spark, rows)).collect())
    assert found == [(1, "en", ""), (2, "", ""), (3, "en", "E"), (4, "en", "B"), (5, "", "A"), (6, "de", "AE"), (7, "de", "ACD"),
                     (7, "de", "ACD"), (8, "en", ""), (9, "", "A")]
    assert filter_audit.audit_filters(documents(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_matrix_columns_are_shared_by_all_shards(spark):
    rows = spark.createDataFrame([(i, "", f"all {'some ' * (i % 3)} only{i}", "") for i in range(40)],
                                 "doc_id long, part string, text string, digest string").repartition(5)
    cells = {}
    matrix = filter_audit.term_matrix(rows)
    for s in matrix.rows.join(matrix.columns, "shard").collect():
        starts, counts, columns = (np.frombuffer(x, t) for x, t in ((s.row_starts, "<i4"), (s.counts, "<i4"), (s.columns, "<i8")))
        for i, doc in enumerate(s.doc_ids):
            at = slice(starts[i], starts[i + 1])
            cells[doc] = dict(zip(columns[at].tolist(), counts[at].tolist()))
    shared = set.intersection(*[set(c) for c in cells.values()])
    assert len(shared) == 1 and len(set().union(*cells.values())) == 42
    assert all(sorted(c.values()) == sorted([1, 1] + [i % 3] * (i % 3 > 0)) for i, c in cells.items())


def test_matrix_tables_take_less_room_than_plain_parquet(spark, data_dir, scratch):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", F.lit("").alias("part"), F.coalesce("text", F.lit("")).alias("text"), F.lit("").alias("digest"))

    def size(table):
        return sum(Path(urlparse(f).path).stat().st_size for f in table.inputFiles())

    matrix = filter_audit.term_matrix(docs)
    for name, table in (("columns", matrix.columns), ("dictionary", matrix.dictionary)):
        table.write.parquet(f"{scratch}/matrix/{name}", compression="snappy")
        assert size(table) < 0.8 * size(spark.read.parquet(f"{scratch}/matrix/{name}")), name


# ------------------------------------------------------------------ secrets

def plain_base(text):
    """The patterns' finds by start, then kind. All secrets in these tests are made up."""
    found = []
    for m in re.finditer(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
        found += [(m.start(), 0, "assign", m.end())] * (len(m[2]) >= 8)
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def plain_entropy(value):
    windows = [Counter(value[i : i + secrets.WINDOW]).values() for i in range(len(value) - secrets.WINDOW + 1)]
    return max(-sum(c / secrets.WINDOW * log2(c / secrets.WINDOW) for c in w) for w in windows)


def test_patterns_find_what_their_definition_says(spark):
    rng = np.random.default_rng(4)
    bits = ["password", "PassWD", "secret", "token", "apikey", "api_key", "API-KEY", "=", ":", " ", "  ", '"', "'", "AKIA", "ABCD1234EFGH", "é", "\U0001f511",
            "abcdef0123456789", "a1", "x9/y+z", "hunter22", "\n", "_.", "g"]
    texts = ["".join(rng.choice(bits, rng.integers(0, 40))) for _ in range(600)]
    texts += ["token=secret:abcdefghijkl", "secret " * 30_000 + "= 'abcdefgh'", "f" * 200_000, "token=12345678 " * 2_000]
    rows = [*enumerate(texts), (10_000, None), (10_001, "")]
    found = {r.doc_id: r for r in secrets.find_secrets(documents(spark, [(i, t, "") for i, t in rows])).collect()}
    for i, text in rows:
        base = plain_base(text or "")
        assert found[i].base == ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in base)
        assert [found[i].n_assign, found[i].n_access, found[i].n_hex] == [sum(b[1] == k for b in base) for k in range(3)]
        assert set(filter(None, found[i].base.split(","))) <= set(found[i].spans.split(","))


def test_window_entropy_equals_that_of_each_window(spark):
    rng = np.random.default_rng(5)
    alphabet = list(secrets.KEY_CHARACTERS)
    values = ["".join(rng.choice(alphabet[: rng.integers(1, 65)], rng.integers(20, 90))) for _ in range(200)] + ["short"]
    found = spark.createDataFrame([(v,) for v in values], "v string").select("v", secrets.highest_entropy(F.col("v")).alias("h"))
    for v, h in found.collect():
        assert h is None if v == "short" else abs(h - plain_entropy(v)) < 1e-9


def test_random_keys_are_secrets_and_names_are_not(spark):
    keys = ["ghp_x7Kq2LmZ9vTb4RwY8nJc3HdF6sGp", "9f3kq7zx2mv8tb4wc6np1rj5", "Zk3-9xQ_7bLm2Vt8Rw4Yp6Nc"]
    others = ["Donaudampfschifffahrtsgesellschaft", "some-long-title-about-3-things-2024", "550e8400-e29b-41d4-a716-446655440000",
              "aaaaaaaaaaaaaaaaaaaaaaaa1a1a1a", "max_position_embeddings_v2", "12345678901234567890123456"]
    text = "é " + " ".join(keys + others)
    row = secrets.find_secrets(documents(spark, [(1, text, "")])).first()
    assert row.base == "" and row.spans == ",".join(f"entropy:{text.index(k)}:{text.index(k) + len(k)}" for k in keys)
    allowed = secrets.find_secrets(documents(spark, [(1, text, "")]), allowed=[*secrets.ALLOWED, "ghp_.*"]).first()
    assert allowed.spans.count("entropy") == 2


# ------------------------------------------------------------------ phrases

def plain_phrases(rows, least, top):
    count, total = Counter(), Counter()
    for _, text, lang in rows:
        part = lang or "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[part] += len(words)
            count.update((part, tuple(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    kept = {k: n for k, n in count.items() if len(k[1]) > 1 and n >= least}
    for (part, p), a in kept.items():
        if any(q == part and len(w) > len(p) and 100 * f >= 80 * a and any(w[i : i + len(p)] == p for i in range(len(w)))
               for (q, w), f in kept.items()):
            continue
        cuts = [(2_000_000 * a // (count[part, p[:k]] + count[part, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out.append((part, -score, -a, " ".join(p).encode(), count[part, p[:k]], count[part, p[k:]]))
    ranked = []
    for part in total:
        for rank, (_, s, a, p, left, right) in enumerate(sorted(r for r in out if r[0] == part)[:top], 1):
            ranked.append((part, rank, p.decode(), -a, left, right, total[part], -s))
    return sorted(ranked)
