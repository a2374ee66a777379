"""Archives, URL rules and vector links against plain readings of small rows."""

import hashlib

import numpy as np
from opinionlens.llm import embedding_links, shared_files, url_rules, web_archive

from tests.compare import duck


def test_archives_return_every_page(spark):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/1", long), (2, None, long), (3, "http://a/3%\r\nX: y", "short"), (4, "http://a/4", "short"), (5, "http://a/5", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = web_archive.write_archives(pages, shared_files.new_folder(spark, "archive_test"))
    found = {r.id: r for r in web_archive.read_records(index).collect()}
    for page_id, url, html in rows:
        body = (html or "").encode()
        r = found[page_id]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(body), hashlib.sha1(body).hexdigest())
    assert (found[1].record_type, found[1].refers_to, found[2].record_type) == ("revisit", 2, "response")
    assert found[4].record_type == "response" and bytes(found[4].payload) == b"short"
    assert [r.id for r in web_archive.read_records(index.where("url = 'http://a/4'")).collect()] == [4]


def test_archives_are_read_by_several_tasks(spark):
    pages = spark.range(2000).selectExpr("id page_id", "'http://a' url", "repeat(sha2(string(id), 256), 20) html", "id digest", "'x' path")
    records = web_archive.read_records(web_archive.write_archives(pages, shared_files.new_folder(spark, "archive_test")), payloads=False)
    assert records.count() == 2000 and records.selectExpr("spark_partition_id() part").distinct().count() > 1
    assert web_archive.read_records(web_archive.write_archives(pages.limit(0), shared_files.new_folder(spark, "archive_test"))).count() == 0


def test_url_verdicts_match_reference_sql(spark, data_dir):
    con = duck(data_dir)
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{data_dir}/pages.parquet')")
    expected = sorted(con.execute(url_rules.PAGE_URL_VERDICTS_SQL).fetchall())
    assert sorted(tuple(r) for r in url_rules.page_url_verdicts(spark, data_dir).collect()) == expected


def test_odd_urls_and_repeated_rows(spark):
    urls = spark.createDataFrame([(1, None), (2, "no scheme"), (3, "http://X.Example.ORG/en/12?q"), (3, "http://X.Example.ORG/en/12?q"),
                                  (4, "http://org")], "page_id long, url string")
    found = sorted(tuple(r) for r in url_rules.judge_urls(urls, url_rules.rule_table(spark)).fillna("-").collect())
    assert found == [(1, "", "", "-", "allow"), (2, "", "", "-", "allow")] + 2 * [
        (3, "x.example.org", "/en/12", "example.org/en/1", "block")] + [(4, "org", "", "-", "allow")]


def test_hosts_of_very_many_labels(spark):
    host = "a." * 30_000 + "example.org"
    urls = spark.createDataFrame([(1, f"http://{host}/es/", "x"), (2, f"http://{host}./es/", "x"), (None, "http://.org/", "x")],
                                 "page_id long, url string, rule string")
    found = {(r.page_id, r.rule, r.verdict) for r in url_rules.judge_urls(urls, url_rules.rule_table(spark)).collect()}
    assert found == {(1, "example.org/es/", "block"), (2, None, "allow"), (None, "org/", "allow")}
    assert {r.verdict for r in url_rules.judge_urls(urls, url_rules.rule_table(spark).limit(0)).collect()} == {"allow"}


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "CELL_VECTORS", 64)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 16))
    vectors = centres[rng.integers(0, 30, 300)] + 0.15 * rng.standard_normal((300, 16))
    vectors[10:14] = vectors[9]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, [None] * 16, 1), (304, vectors[0].tolist(), None)]
    found = {r.vec_id: r for r in embedding_links.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= embedding_links.COSINE).sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(300)])
    assert (got <= links).all() and got.sum() >= 0.95 * links.sum()
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(300, 305))
