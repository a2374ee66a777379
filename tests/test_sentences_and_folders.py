"""Learned abbreviations, real files in a folder, invalid JSON, and the dataset store."""

from collections import Counter
from datetime import datetime

import pytest

from opinionlens.operators.abbreviations import learn_abbreviations
from opinionlens.operators.scoring import Words
from opinionlens.operators.tweets import KeywordError
from opinionlens.plans import erasure_jobs, folder_jobs, keyword_jobs, sentence_jobs, tweet_jobs, upload_jobs
from opinionlens.sources import tables
from opinionlens.sources import uploads as up
from opinionlens.sources.videos import with_outcome

LISTED = ("Mr.", "Mrs.", "Ms.", "Dr.", "St.", "e.g.", "i.e.", "vs.")


def write(path, text, mode="w"):
    with open(path, mode, encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.fixture(scope="module")
def words(spark):
    return Words.from_tables(spark.createDataFrame([("good", 2.0), ("bad", -2.0)], "term string, valence double"),
                             spark.createDataFrame([], "term string, kind string"))


# ---------------------------------------------------------------- sentences

def test_trained_split_agrees_with_the_listed_abbreviations(spark, data_dir):
    rows = [Counter((r.upload_id, r.line_no, r.sentence) for r in job(spark, data_dir).collect())
            for job in (sentence_jobs.trained_sentence_split, upload_jobs.sentence_split)]
    shared = (rows[0] & rows[1]).total()
    assert shared >= 0.95 * rows[0].total() and shared >= 0.95 * rows[1].total()


def test_sentences_give_back_their_lines(spark, odd_dir):
    lines = {(r.upload_id, r.line_no): r.value for r in upload_jobs.upload_text_lines(spark, odd_dir).collect()}
    found = {}
    for r in sentence_jobs.trained_sentence_split(spark, odd_dir).orderBy("sentence_no").collect():
        found.setdefault((r.upload_id, r.line_no), []).append(r.sentence)
    bare = lambda s: s.replace(" ", "").replace("\t", "")
    assert all(bare("".join(found.get(k, []))) == bare(v) for k, v in lines.items())


def test_abbreviations_of_another_language_are_learned_and_saved(spark, scratch):
    text = "Das kostet ca. drei Euro. Frau Prof. Ott kam z.B. gestern. Es war schön. Alles war schön und gut... Wir sahen Euro und Ott. " * 30
    texts = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    assert {r.word for r in learn_abbreviations(texts).collect()} == {"ca.", "prof.", "z.b."}
    sentence_jobs.save_abbreviations(texts, f"{scratch}/german")
    known = sentence_jobs.load_abbreviations(spark, f"{scratch}/german")
    lines = spark.createDataFrame([(1, 1, "Prof. Ott zahlte ca. drei Euro. Gut.")], "upload_id long, line_no long, value string")
    assert [r.sentence for r in up.sentences(lines, known).collect()] == ["Prof. Ott zahlte ca. drei Euro.", "Gut."]
    nothing = texts.where("text = ''")
    assert learn_abbreviations(nothing).count() == 0


# ------------------------------------------------------------------- folder

def test_one_text_file_is_read_by_several_tasks(spark, scratch):
    write(f"{scratch}/large.txt", "a line of text\n" * 200_000)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        lines = folder_jobs.read_lines(spark, [f"{scratch}/large.txt"])
        assert lines.rdd.getNumPartitions() > 4 and lines.count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_folder_report_reads_all_formats(spark, scratch, words, tmp_path):
    folder = tmp_path / "my files"
    (folder / "inner").mkdir(parents=True)
    write(folder / "posts.txt", "good service. Bad service! no\r\nservice of Dr. Who\n\nService\n")
    write(folder / "a.csv", 'id,day,text\n1,2026-01-01,"bad ""service"",\nreally"\n2,2026-01-02,\n3,2026-01-03,good service.\n')
    write(folder / "inner" / "b.CSV", "comment\nservice\nservice\n")
    write(folder / "c.json", '[{"n": 1, "body": "good service."},\n {"n": 2, "body": null}, {"n": 3}]')
    write(folder / "d.json", '{"body": "service by line"}\n{"body": "other"}\n')
    write(folder / "notes.pdf", "service")
    root = f"{scratch}/folder-store"
    found = {(r.format, r.text): (r["items"], r.compound_score) for r in folder_jobs.folder_report(spark, str(folder), words, root).collect()}
    good = round(2 / 19**0.5, 4)
    assert found == {("txt", "good service."): (1, good), ("txt", "Bad service!"): (1, -round(2.292 / (2.292**2 + 15) ** 0.5, 4)),
                     ("txt", "service of Dr. Who"): (1, 0.0), ("csv", 'bad "service",\nreally'): (1, -good), ("csv", "good service."): (1, good),
                     ("csv", "service"): (2, 0.0), ("json", "good service."): (1, good), ("json", "service by line"): (1, 0.0)}
    assert spark.read.parquet(f"{root}/raw/txt").count() == 4 and spark.read.parquet(f"{root}/raw/csv").count() == 5
    assert spark.read.parquet(f"{root}/report/top_positive").count() == 3
    for keyword in (None, ""):
        with pytest.raises(KeywordError):
            folder_jobs.folder_report(spark, str(folder), words, root, keyword)


# --------------------------------------------------------------------- JSON

def test_text_that_is_no_json_is_refused(spark):
    bodies = ["{'a':'x'}", '{"a":NaN}', '{"a":Infinity}', '[{"a":1}] x', '{"a":1}']
    rows = [(i, "f.json", datetime(2026, 1, 1), "k", b) for i, b in enumerate(bodies)]
    assert {r.upload_id for r in up.json_broken(up.route(spark.createDataFrame(rows, tables.UPLOADS))).collect()} == {0, 1, 2, 3}
    bodies = ["{'items':[]}", '{"items":[],"a":NaN}', '{"items":[]}']
    rows = [(i, "k", datetime(2026, 1, 1), 200, b) for i, b in enumerate(bodies)]
    found = with_outcome(spark.createDataFrame(rows, tables.VIDEO_RESPONSES)).orderBy("response_id").collect()
    assert [r.reason for r in found] == ["invalid_json", "invalid_json", None]


# ------------------------------------------------------------------- stores

@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_dataset_store_replays_upload_requests_in_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    items = {}
    for r in upload_jobs.text_items(up.route(tables.uploads(spark, data_dir))).collect():
        items.setdefault(r.upload_id, []).append((r.item_no, r.text))
    store = {}
    for r in tables.search_requests(spark, data_dir).where("source = 'upload'").orderBy("requested_at", "request_id").collect():
        hits = {(r.upload_id, n, t) for n, t in items.get(r.upload_id, []) if r.keyword and t is not None and r.keyword in t}
        if hits:
            store[r.keyword] = hits
    found = {}
    for r in keyword_jobs.upload_dataset_store(spark, data_dir).collect():
        found.setdefault(r.keyword, set()).add((r.upload_id, r.item_no, r.text))
    assert found == store and store


def test_erasure_keeps_the_files_of_other_keywords(spark, scratch):
    def tweet(i, keyword, name, fetched=1, lang="en"):
        user = name and ("N", name, 1, False)
        return (i, keyword, datetime(2026, 1, fetched), None, "good", user, 1, 1, lang, False)

    archive = spark.createDataFrame([
        tweet(1, "a b:c", "gone"), tweet(2, "a b:c", "other"), tweet(3, "100%", "gone"), tweet(3, "100%", None, 2, "fr"), tweet(4, "x", "Gone"),
        tweet(1, "y", None), tweet(5, "y", None)], tables.TWEET_ARCHIVE)
    root, data_dir = f"{scratch}/erasure", f"{scratch}/erasure-data"
    archive.write.parquet(f"{data_dir}/tweet_archive.parquet")
    spark.createDataFrame([("good", 1.0)], tables.LEXICON).write.parquet(f"{data_dir}/lexicon.parquet")
    spark.createDataFrame([], tables.MODIFIERS).write.parquet(f"{data_dir}/modifiers.parquet")
    tweet_jobs.tweet_raw_upsert(spark, data_dir, root)
    tweet_jobs.tweet_scoring_all(spark, data_dir, root)

    def files(keyword):
        rows = spark.read.schema(tables.TWEET_ARCHIVE).parquet(f"{root}/raw/tweets").where(f"keyword = '{keyword}'")
        return {r[0] for r in rows.select("_metadata.file_path").collect()}

    before = files("x")
    first = {tuple(r) for r in erasure_jobs.erase_author(spark, archive, "gone", root).collect()}
    assert first == {("a b:c", 1, 1, 1, 1), ("100%", 1, 0, 1, 0), ("x", 0, 1, 0, 1), ("y", 1, 1, 1, 1)}
    assert files("x") == before and files("100%") == set()
    assert {r.id for r in spark.read.parquet(f"{root}/raw/tweets").collect()} == {2, 4, 5}
    again = erasure_jobs.erase_author(spark, archive, "gone", root).collect()
    assert sum(r.raw_removed + r.scored_removed for r in again) == 0
