"""Upload parsing compared with a brute-force reading by Python's csv and json
modules, over the sf0.01 uploads and over small files made up for the test."""

from __future__ import annotations

import csv
import io
import json
import re

import pytest
from pyspark.sql import functions as F

from opinionlens.plans import upload_jobs as jobs
from opinionlens.sources import uploads as up
from opinionlens.sources.tables import UPLOADS

ABBREV = {"Mr.", "Mrs.", "Ms.", "Dr.", "St.", "e.g.", "i.e.", "vs."}
WS = "\t\n\x0b\x0c\r \x85\xa0                　"


def fmt(name: str) -> str:
    ext = name.rsplit(".", 1)[1].lower() if "." in name else None
    return {"txt": "txt", "text": "txt", "csv": "csv", "json": "json"}.get(ext, "unsupported")


def brute_lines(content: str) -> list[str]:
    if content == "":
        return []
    body = re.sub(r"(\r\n|\r|\n)\Z", "", content)
    return re.split(r"\r\n|\r|\n", body)


def brute_sentences(line: str) -> list[str]:
    out, start = [], 0
    for m in re.finditer(r"([.!?]+[\"')\]]*)[ \t]+", line):
        end = m.end(1)
        word_start = end
        while word_start > 0 and line[word_start - 1] not in WS:
            word_start -= 1
        if line[word_start:end] in ABBREV:
            continue
        out.append(line[start:end])
        start = m.end()
    out.append(line[start:])
    return [s.strip(" \t") for s in out if s.strip(" \t")]


def brute_csv(content: str) -> list[list]:
    rows = [r for r in csv.reader(io.StringIO(content, newline=""), quoting=csv.QUOTE_NOTNULL) if r]
    return rows


def brute_json(content: str):
    try:
        v = json.loads(content)
        if isinstance(v, list):
            return [x for x in v if isinstance(x, dict)]
        if isinstance(v, dict):
            return [v]
    except ValueError:
        pass
    lines = [ln for ln in re.split(r"\r\n|\r|\n", content) if ln.strip(WS)]
    recs = []
    for ln in lines:
        try:
            v = json.loads(ln)
        except ValueError:
            return None
        if not isinstance(v, dict):
            return None
        recs.append(v)
    return recs or None


def _uploads(spark, data_dir):
    return [r.asDict() for r in spark.read.schema(UPLOADS).parquet(f"{data_dir}/uploads.parquet").collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir, odd_dir):
    return data_dir if request.param == "sf0.01" else odd_dir


def test_routing(spark, folder):
    got = {(r.upload_id, r.format) for r in jobs.upload_format_routing(spark, folder).collect()}
    want = {(u["upload_id"], fmt(u["file_name"])) for u in _uploads(spark, folder)}
    assert got == want


def test_lines_and_sentences(spark, folder):
    ups = [u for u in _uploads(spark, folder) if fmt(u["file_name"]) == "txt"]
    want_lines = {(u["upload_id"], i + 1, v) for u in ups for i, v in enumerate(brute_lines(u["content"]))}
    got_lines = {tuple(r) for r in jobs.upload_text_lines(spark, folder).collect()}
    assert got_lines == want_lines
    want_s = {
        (uid, ln, j + 1, s)
        for (uid, ln, v) in want_lines
        for j, s in enumerate(brute_sentences(v))
    }
    got_s = {tuple(r) for r in jobs.sentence_split(spark, folder).collect()}
    assert got_s == want_s


def test_csv_cells(spark, folder):
    want = set()
    for u in _uploads(spark, folder):
        if fmt(u["file_name"]) != "csv":
            continue
        rows = brute_csv(u["content"])
        if not rows:
            continue
        header = rows[0]
        for i, rec in enumerate(rows[1:], start=1):
            for j, name in enumerate(header):
                want.add((u["upload_id"], i, name, rec[j] if j < len(rec) else None))
    got = {tuple(r) for r in jobs.upload_csv_strings(spark, folder).collect()}
    assert got == want


def test_json_records(spark, folder):
    want = set()
    for u in _uploads(spark, folder):
        if fmt(u["file_name"]) != "json":
            continue
        recs = brute_json(u["content"]) or []
        for i, rec in enumerate(recs, start=1):
            for k, v in rec.items():
                t = ("string" if isinstance(v, str) else "boolean" if isinstance(v, bool)
                     else "null" if v is None else "object" if isinstance(v, dict)
                     else "array" if isinstance(v, list) else "number")
                want.add((u["upload_id"], i, k, t, v if t == "string" else None))
    got = {(r.upload_id, r.record_no, r.field, r.json_type, r.value if r.json_type == "string" else None)
           for r in jobs.upload_json_records(spark, folder).collect()}
    assert got == want


def _made_up(spark, rows):
    return up.route(spark.createDataFrame(rows, UPLOADS))


def test_csv_quotes_line_breaks_and_short_rows(spark):
    # Made-up CSV upload for the test.
    content = 'id,meta.note,text\n1,"a ""q""","line one\nline two"\n2,x\n\n3,,"c,d",extra\n'
    routed = _made_up(spark, [(1, "t.CSV", None, "k", content)])
    got = sorted(tuple(r) for r in up.csv_cells(routed).select(
        "record_no", "column_name", "value").collect())
    assert got == sorted([
        (1, "id", "1"), (1, "meta.note", 'a "q"'), (1, "text", "line one\nline two"),
        (2, "id", "2"), (2, "meta.note", "x"), (2, "text", None),
        (3, "id", "3"), (3, "meta.note", None), (3, "text", "c,d"),
    ])
    types = {r.column_name: r.inferred_type for r in up.csv_types(
        up.csv_cells(routed), up.csv_columns(routed)).collect()}
    assert types == {"id": "int", "meta.note": "string", "text": "string"}


def test_json_forms(spark):
    # Made-up JSON uploads: an array, JSON Lines, and a file cut short.
    rows = [
        (1, "a.json", None, "k", '[{"b": "x", "n": 1}, 5, {"b": null}]'),
        (2, "b.json", None, "k", '{"b": "y"}\n\n{"b": "z", "o": {"p": [1]}}\n'),
        (3, "c.json", None, "k", '[{"b": "x"}, {"b": '),
    ]
    routed = _made_up(spark, rows)
    got = sorted(tuple(r) for r in up.json_fields(up.json_records(routed)).collect())
    assert got == sorted([
        (1, 1, "b", "string", "x"), (1, 1, "n", "number", "1"), (1, 2, "b", "null", "null"),
        (2, 1, "b", "string", "y"), (2, 2, "b", "string", "z"), (2, 2, "o", "object", '{"p":[1]}'),
    ])
    assert [r.upload_id for r in up.json_broken(routed).collect()] == [3]


def test_text_column_pick_rules(spark):
    # Made-up uploads: the maximum decides, ties go to the first column, all-NULL
    # columns are ignored, and a file without text has no pick.
    rows = [
        (1, "a.csv", None, "k", "a,b\n123456789,x\n123456789,0123456789\n"),
        (2, "b.csv", None, "k", "a,b\nxy,zw\n"),
        (3, "c.json", None, "k", '[{"z": "long text", "a": "long text", "n": null}]'),
        (4, "d.csv", None, "k", "n\n1\n2\n"),
    ]
    routed = _made_up(spark, rows)
    got = {r.upload_id: (r.text_column, r.max_length) for r in jobs.pick_text_columns(routed).collect()}
    assert got == {1: ("b", 10), 2: ("a", 2), 3: ("a", 9), 4: (None, 0)}


def test_sentence_abbreviations(spark):
    df = spark.createDataFrame([("Mr. Lee left. Great day! :)",), ("",)], "value string")
    from opinionlens.functions.text import split_sentences
    got = [r.s for r in df.select(split_sentences(F.col("value")).alias("s")).collect()]
    assert got == [["Mr. Lee left.", "Great day!", ":)"], []]


def test_upload_files_read_from_a_folder(spark, scratch):
    import os

    from opinionlens.plans.upload_jobs import text_items
    from opinionlens.sources.files import read_upload_files

    # Made-up uploaded files for the test.
    folder = os.path.join(scratch, "uploaded-files")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "posts.TXT"), "w", newline="") as f:
        f.write("Mr. Lee said apple pie is good. Great!\r\nsecond line\n")
    with open(os.path.join(folder, "rows.csv"), "w", newline="") as f:
        f.write('id,body\n1,"apple, ""fresh"""\n2,pear\n')
    with open(os.path.join(folder, "notes.md"), "w") as f:
        f.write("ignored")
    routed = up.route(read_upload_files(spark, folder, "apple"))
    assert sorted((r.file_name, r.format) for r in routed.collect()) == [
        ("notes.md", "unsupported"), ("posts.TXT", "txt"), ("rows.csv", "csv"),
    ]
    items = sorted((r.dataset, r.item_no, r.text) for r in text_items(routed).collect())
    assert items == [
        ("posts.TXT", 1, "Mr. Lee said apple pie is good."), ("posts.TXT", 2, "Great!"),
        ("posts.TXT", 3, "second line"), ("rows.csv", 1, 'apple, "fresh"'), ("rows.csv", 2, "pear"),
    ]
