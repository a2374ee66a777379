"""Jobs over uploaded files: routing, parsing, the raw and text stores, picking
the text column, keyword filtering, scoring and the dataset score store."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinionlens.functions.text import ABBREVIATIONS, split_sentences
from opinionlens.operators import report
from opinionlens.operators.scoring import SCORE_COLUMNS, Words, attach_scores, polarity
from opinionlens.plans import stores
from opinionlens.plans.tweet_jobs import words
from opinionlens.session import new_store_dir
from opinionlens.sources import tables
from opinionlens.sources import uploads as up

TEXT_ITEMS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("item_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("dataset", T.StringType()),
    ]
)

SCORED_ITEMS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("item_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("compound_score", T.DoubleType()),
        T.StructField("positive_score", T.DoubleType()),
        T.StructField("negative_score", T.DoubleType()),
        T.StructField("keyword", T.StringType()),
    ]
)


def _routed(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.route(tables.uploads(spark, data_dir))


def upload_format_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload's format by its file name: txt, csv, json or unsupported."""
    return _routed(spark, data_dir).select("upload_id", "file_name", "format")


def upload_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.text_lines(_routed(spark, data_dir))


def sentence_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.sentences(up.text_lines(_routed(spark, data_dir)))


def upload_csv_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.csv_cells(_routed(spark, data_dir)).select(
        "upload_id", "record_no", "column_name", "value"
    )


def upload_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = _routed(spark, data_dir)
    return up.csv_types(up.csv_cells(routed), up.csv_columns(routed))


def upload_json_records(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Top-level fields of every record of every json upload; broken files are
    written to a quarantine table."""
    routed = _routed(spark, data_dir)
    path = (store_dir or new_store_dir(spark, "json_quarantine")) + "/quarantine/json"
    up.json_broken(routed).write.mode("append").parquet(path)
    return up.json_fields(up.json_records(routed))


def column_profile(routed: DataFrame) -> DataFrame:
    """Longest value of every string column of every csv and json upload, with
    the column's order key (csv header place, or 0 for json, whose fields are
    ordered by name): upload_id, column_name, max_length, order_pos."""
    cells = up.csv_cells(routed)
    types = up.csv_types(cells, up.csv_columns(routed)).where(F.col("inferred_type") == "string")
    lengths = cells.groupBy("upload_id", "position").agg(
        F.max(F.char_length("value")).alias("len")
    )
    csv_profile = types.join(lengths, ["upload_id", "position"], "left").select(
        "upload_id", "column_name",
        F.coalesce(F.col("len"), F.lit(0)).cast("int").alias("max_length"),
        F.col("position").alias("order_pos"),
    )
    fields = up.json_fields(up.json_records(routed))
    json_profile = fields.groupBy("upload_id", F.col("field").alias("column_name")).agg(
        F.bool_and(F.col("json_type").isin("string", "null")).alias("is_text"),
        F.max(F.when(F.col("json_type") == "string", F.char_length("value"))).alias("len"),
    ).where("is_text").select(
        "upload_id", "column_name",
        F.coalesce(F.col("len"), F.lit(0)).cast("int").alias("max_length"),
        F.lit(0).alias("order_pos"),
    )
    return csv_profile.unionByName(json_profile)


def text_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(_routed(spark, data_dir)).select("upload_id", "column_name", "max_length")


def parsed_tabular_uploads(routed: DataFrame) -> DataFrame:
    """csv uploads with a header row and json uploads that parse: upload_id, format."""
    csv = up.csv_records(routed).where(F.col("header").isNotNull()).select(
        "upload_id", F.lit("csv").alias("format")
    )
    ok_json = routed.where(F.col("format") == "json").join(
        up.json_broken(routed), "upload_id", "left_anti"
    ).select("upload_id", F.lit("json").alias("format"))
    return csv.unionByName(ok_json)


def pick_text_columns(routed: DataFrame) -> DataFrame:
    """The text column of every parsed csv and json upload: the string column
    with the longest single value, ties to the first in column order; NULL and 0
    when no string column has a non-empty value. Columns: upload_id,
    text_column, max_length, order_pos."""
    prof = column_profile(routed).where(F.col("max_length") > 0)
    best = prof.groupBy("upload_id").agg(
        F.min_by(
            F.struct("column_name", "max_length", "order_pos"),
            F.struct((-F.col("max_length")).alias("l"), "order_pos", "column_name"),
        ).alias("b")
    )
    return parsed_tabular_uploads(routed).join(best, "upload_id", "left").select(
        "upload_id",
        F.col("b.column_name").alias("text_column"),
        F.coalesce(F.col("b.max_length"), F.lit(0)).cast("int").alias("max_length"),
        F.col("b.order_pos").alias("order_pos"),
        "format",
    )


def text_column_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    return pick_text_columns(_routed(spark, data_dir)).select(
        "upload_id", "text_column", "max_length"
    )


def text_items(routed: DataFrame, abbreviations: tuple[str, ...] = ABBREVIATIONS) -> DataFrame:
    """The one-column text table of every supported upload, before any keyword
    filter: upload_id, item_no, text, format, dataset (the file name).

    txt: sentences numbered in line order, then sentence order (built in the
    row, so no shuffle). csv and json: the picked column's value per record."""
    txt = routed.where(F.col("format") == "txt").select(
        "upload_id", "file_name",
        F.flatten(F.transform(up.lines(F.col("content")), lambda ln: split_sentences(ln, abbreviations))).alias("s"),
    )
    txt_items = txt.select("upload_id", "file_name", F.posexplode_outer("s").alias("i", "text")).where(
        F.col("i").isNotNull()
    ).select(
        "upload_id", (F.col("i") + 1).cast("bigint").alias("item_no"), "text",
        F.lit("txt").alias("format"), F.col("file_name").alias("dataset"),
    )
    pick = pick_text_columns(routed).where(F.col("text_column").isNotNull())
    names = routed.select("upload_id", "file_name")
    cells = up.csv_cells(routed)
    csv_items = cells.join(
        pick.where(F.col("format") == "csv").select(
            "upload_id", F.col("order_pos").alias("position")
        ),
        ["upload_id", "position"],
    ).join(names, "upload_id").select(
        "upload_id", F.col("record_no").alias("item_no"), F.col("value").alias("text"),
        F.lit("csv").alias("format"), F.col("file_name").alias("dataset"),
    )
    recs = up.json_records(routed).join(
        pick.where(F.col("format") == "json").select("upload_id", "text_column"), "upload_id"
    )
    json_items = recs.join(names, "upload_id").select(
        "upload_id", F.col("record_no").alias("item_no"),
        up.json_text(F.col("rec"), F.col("text_column")).alias("text"),
        F.lit("json").alias("format"), F.col("file_name").alias("dataset"),
    )
    return txt_items.unionByName(csv_items).unionByName(json_items)


def upload_text_append(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                       abbreviations: tuple[str, ...] = ABBREVIATIONS) -> DataFrame:
    """Append every supported upload's text items to the text store, partitioned
    by format and dataset, and report uploads that give no text column.

    ``abbreviations`` may be those of ``sentence_jobs.load_abbreviations``."""
    routed = _routed(spark, data_dir)
    root = store_dir or new_store_dir(spark, "text_append")
    stores.append(text_items(routed, abbreviations), root + "/text", ["format", "dataset"])
    no_column = pick_text_columns(routed).where(F.col("text_column").isNull()).select(
        "upload_id", "format"
    )
    no_column.write.mode("append").parquet(root + "/report/no_text_column")
    stored = spark.read.schema(TEXT_ITEMS).parquet(root + "/text")
    return stored.select("upload_id", "dataset", "item_no", "text")


def keyword_items(routed: DataFrame) -> DataFrame:
    items = text_items(routed)
    kw = routed.select("upload_id", "keyword", "uploaded_at", "format")
    return items.drop("format").join(kw, "upload_id").where(
        (F.col("keyword") != "") & F.col("text").contains(F.col("keyword"))
    )


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text items that contain their upload's keyword, literally and case-sensitively."""
    return keyword_items(_routed(spark, data_dir)).select("upload_id", "item_no", "keyword", "text")


def scored_upload_items(routed: DataFrame, w: Words) -> DataFrame:
    """Kept items of every upload, scored: upload_id, keyword, item_no, text,
    scores, plus uploaded_at and dataset for the stores."""
    kept = keyword_items(routed)
    return attach_scores(kept, w, "text")


def upload_keyword_report(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """For every upload: route it, append its raw rows and its text items, keep
    the items containing its keyword, score them, and store each keyword's latest
    upload in the dataset score store (apart from tweet scores)."""
    # The parsed uploads and their text items feed several writes; persisting them
    # (memory, spilling to disk) parses each file once.
    routed = _routed(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    root = store_dir or new_store_dir(spark, "upload_report")
    routed.where(F.col("reject_reason").isNotNull()).select(
        "upload_id", "file_name", "reject_reason"
    ).write.mode("append").parquet(root + "/rejected/uploads")
    append_raw(routed, root)
    items = text_items(routed).persist(StorageLevel.MEMORY_AND_DISK)
    stores.append(items, root + "/text", ["format", "dataset"])
    kw = routed.select("upload_id", "keyword", "uploaded_at")
    kept = items.drop("format").join(kw, "upload_id").where(
        (F.col("keyword") != "") & F.col("text").contains(F.col("keyword"))
    )
    attach_scores(kept, words(spark, data_dir), "text").write.mode("append").parquet(root + "/scored/items")
    scored = spark.read.parquet(root + "/scored/items")
    items.unpersist()
    routed.unpersist()
    # The dataset store keeps, per keyword, the rows of the latest upload that
    # found it; other keywords' partitions are left alone.
    latest = scored.groupBy("keyword").agg(
        F.max_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("upload_id")
    )
    stores.overwrite_partitions(
        scored.join(latest, ["keyword", "upload_id"], "left_semi").select(*SCORED_ITEMS.fieldNames()),
        root + "/scored/datasets",
    )
    for name, part in upload_report(scored).items():
        part.write.mode("append").parquet(f"{root}/report/{name}")
    return scored.select("upload_id", "keyword", "item_no", "text", *SCORE_COLUMNS)


def upload_report(scored: DataFrame) -> dict[str, DataFrame]:
    """Shares, scatter and top 5 each way per upload."""
    by = ["upload_id"]
    tie = [F.col("item_no").asc()]
    shown = ["item_no", "text", "compound_score"]
    return {
        "shares": report.polarity_shares(report.polarity_counts(scored, by), by),
        "scatter": report.score_scatter(scored, by),
        "top_positive": report.top_positive(scored, by, tie, shown),
        "top_negative": report.top_negative(scored, by, tie, shown),
    }


def append_raw(routed: DataFrame, root: str, names: DataFrame | None = None) -> DataFrame:
    """Append each supported upload's raw rows to the raw store of its format
    (one dataset per file name); csv cells stay strings. Returns the row counts.

    An upload is stored once for each of its rows in ``names`` (upload_id, file_name),
    by default once."""
    if names is None:
        names = routed.select("upload_id", "file_name")
    txt = up.text_lines(routed).join(names, "upload_id")
    stores.append(txt.withColumnRenamed("file_name", "dataset"), root + "/raw/txt", ["dataset"])
    cells = up.csv_cells(routed).join(names, "upload_id")
    stores.append(cells.withColumnRenamed("file_name", "dataset"), root + "/raw/csv", ["dataset"])
    recs = up.json_records(routed).join(names, "upload_id")
    stores.append(
        recs.select("upload_id", "record_no", F.col("rec").alias("record"),
                    F.col("file_name").alias("dataset")),
        root + "/raw/json", ["dataset"],
    )
    up.json_broken(routed).write.mode("append").parquet(root + "/quarantine/json")
    return raw_counts(routed)


def raw_counts(routed: DataFrame) -> DataFrame:
    """Raw rows per supported upload: lines, csv records or json records."""
    n_lines = up.text_lines(routed).groupBy("upload_id").agg(F.count(F.lit(1)).alias("n"))
    n_csv = up.csv_records(routed).select("upload_id", F.size("records").cast("long").alias("n"))
    n_json = up.json_records(routed).groupBy("upload_id").agg(F.count(F.lit(1)).alias("n"))
    counts = n_lines.unionByName(n_csv).unionByName(n_json)
    supported = routed.where(F.col("format") != "unsupported").join(
        up.json_broken(routed), "upload_id", "left_anti"
    )
    return supported.join(counts, "upload_id", "left").select(
        "upload_id", "file_name", "format",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("raw_rows"),
    )


def upload_raw_append(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append every supported upload to the raw store of its format; report the
    rows appended per upload."""
    routed = _routed(spark, data_dir)
    return append_raw(routed, store_dir or new_store_dir(spark, "raw_uploads"))


def upload_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contents uploaded more than once: first upload, copies, file names."""
    u = tables.uploads(spark, data_dir)
    return u.groupBy(F.sha2("content", 256)).agg(
        F.min_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("first_upload_id"),
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("file_name")).alias("file_names"),
    ).where(F.col("copies") >= 2).select("first_upload_id", "copies", "file_names")


def upload_line_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence scores of plain-text uploads rolled up to their lines."""
    sent = up.sentences(up.text_lines(_routed(spark, data_dir)))
    scored = attach_scores(sent, words(spark, data_dir), "sentence")
    return scored.groupBy("upload_id", "line_no").agg(
        F.count(F.lit(1)).cast("int").alias("sentences"),
        F.avg("compound_score").alias("mean_compound"),
    ).withColumn("polarity", polarity(F.col("mean_compound")))
