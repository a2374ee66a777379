"""Uploads and responses that are broken or unusual, with the rows they must give.

All file contents and response bodies are made up for the tests."""

from pyspark.sql import functions as F

from opinionlens.sources import uploads, videos


def routed(spark, files: dict[str, str]):
    return uploads.route(spark.createDataFrame([(i, n, "k", c) for i, (n, c) in enumerate(files.items())],
                                               "upload_id long, file_name string, keyword string, content string"))


def test_an_empty_csv_file_gives_no_rows_and_stops_no_other(spark):
    cells = uploads.csv_cells(routed(spark, {"a.csv": "", "b.csv": "h\nx"})).collect()
    assert [(r.upload_id, r.column_name, r.value) for r in cells] == [(1, "h", "x")]


def test_impossible_times_are_strings(spark):
    files = routed(spark, {"a.csv": "t\n2024-13-45T99:99", "b.csv": "t\n2024-01-02T03:04"})
    types = uploads.csv_types(uploads.csv_cells(files), uploads.csv_columns(files)).collect()
    assert {r.upload_id: r.inferred_type for r in types} == {0: "string", 1: "timestamp"}


def test_json_must_be_one_value_or_one_object_a_line(spark):
    files = routed(spark, {
        "a.json": '{"a":"x"} trailing', "b.json": '{"a":"x"}]', "c.json": '{"a":"x"},{"b":"y"}', "d.json": '{"a":"x"}\n{"b":"y"} z',
        "e.json": '{"a":"x"}\n\n{"b":"y"}', "f.json": '[{"a":"x"}, 3]', "g.json": '{"a":"x"}'})
    counts = uploads.json_records(files).groupBy("upload_id").count().collect()
    assert {r.upload_id: r["count"] for r in counts} == {4: 2, 5: 1, 6: 1}
    assert {r.upload_id for r in uploads.json_broken(files).collect()} == {0, 1, 2, 3}


def test_an_odd_item_keeps_its_response(spark):
    bodies = ['{"items":[{"etag":"e1","id":"plain","snippet":{"title":123}},{"etag":"e2","id":{"videoId":"v"},"snippet":{"title":"T"}}]}',
              '{"items":[]} garbage', '{"items":[', "[]"]
    responses = spark.createDataFrame([(i, "k", 200, b) for i, b in enumerate(bodies)],
                                      "response_id long, keyword string, http_status int, body string").withColumn("fetched_at", F.lit(0))
    found = videos.parse_items(responses).orderBy("position").collect()
    assert [(r.response_id, r.etag, r.video_id, r.title) for r in found] == [(0, "e1", None, None), (0, "e2", "v", "T")]
    assert {r.response_id: r.reason for r in videos.quarantine(responses).collect()} == dict.fromkeys((1, 2, 3), "invalid_json")


def test_a_quote_inside_an_unquoted_field_is_text(spark):
    files = routed(spark, {"a.csv": 'size,note\n5" screen,x\n"7"" tab","a\nb"\n"open,y\n9,"q" r'})
    cells = uploads.csv_cells(files).orderBy("record_no", "position").collect()
    assert [r.value for r in cells] == ['5" screen', "x", '7" tab', "a\nb", '"open', "y", "9", '"q" r']


def test_nested_values_keep_their_key_order(spark):
    files = routed(spark, {"a.json": '[{"m": {"z": 1, "b": [1, "{}"]}, "n": null, "t": "{}"}, "{}"]'})
    fields = uploads.json_fields(uploads.json_records(files)).orderBy("field").collect()
    assert [(r.record_no, r.field, r.json_type, r.value) for r in fields] == [
        (1, "m", "object", '{"z":1,"b":[1,"{}"]}'), (1, "n", "null", "null"), (1, "t", "string", "{}")]


def test_large_json_files_are_read_whole(spark):
    for record, copies, end, records, length in (
        ('{"a":"' + "x" * 990 + '"},', 150_000, '{"a":"y"}]', 150_001, 990),
        ("x" * 1000, 30_000, '"}]', 1, 30_000_000),
    ):
        start = "[" if records > 1 else '[{"a":"'
        file = spark.range(copies, copies + 1).select(
            F.col("id").alias("upload_id"), F.lit("a.json").alias("file_name"),
            F.concat(F.lit(start), F.repeat(F.lit(record), F.col("id").cast("int")), F.lit(end)).alias("content"))
        found = uploads.json_records(uploads.route(file)).agg(
            F.count("*"), F.max(F.length(uploads.json_text(F.col("rec"), F.lit("a"))))).first()
        assert tuple(found) == (records, length)
