"""The dataset job on a folder of real files, read with Spark's own file readers.

Text files are split among tasks, however large one file is. A CSV file may have line
breaks inside quotes and a JSON file may be one array, so each of these is parsed by one
task from start to end; different files are parsed side by side. For folders of very many
small files, ``sources.files`` puts whole files into rows instead.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinionlens.functions.text import ABBREVIATIONS, split_sentences
from opinionlens.operators import report
from opinionlens.operators.scoring import SCORE_COLUMNS, Words, attach_scores
from opinionlens.operators.tweets import check_keyword
from opinionlens.plans import stores
from opinionlens.sources.uploads import file_format

FOLDER_ITEMS = T.StructType([
    T.StructField("text", T.StringType()), T.StructField("format", T.StringType()), T.StructField("dataset", T.StringType())])


def list_files(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Paths of the folder's files by format; unsupported ones are left out."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    named = found.withColumn("format", file_format(F.element_at(F.split("path", "/"), -1)))
    return {r.format: sorted(r.paths) for r in named.where("format <> 'unsupported'").groupBy("format").agg(
        F.collect_list("path").alias("paths")).collect()}


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Lines of text files; Spark cuts large files into parts for several tasks."""
    return spark.read.text(list(paths)).select("value", F.element_at(F.split("_metadata.file_path", "/"), -1).alias("dataset"))


def _read_csv(spark: SparkSession, path: str, typed: bool) -> DataFrame:
    return spark.read.csv(path, header=True, multiLine=True, escape='"', inferSchema=typed)


def _read_json(spark: SparkSession, path: str) -> DataFrame:
    """One array or object over any number of lines, or one object a line."""
    first = spark.read.text(path).where(F.trim("value") != "").first()
    try:
        by_line = first is not None and isinstance(json.loads(first.value), dict)
    except json.JSONDecodeError:
        by_line = False
    return spark.read.json(path, multiLine=not by_line, allowSingleQuotes=False)


def text_column(df: DataFrame) -> str | None:
    """The string column with the longest single value, the first of equal ones; None
    when no string column has text."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != "_corrupt_record"]
    if not names:
        return None
    lengths = df.agg(*[F.coalesce(F.max(F.char_length(F.col(f"`{n}`"))), F.lit(0)) for n in names]).first()
    return names[lengths.index(max(lengths))] if max(lengths) else None


def append_folder(spark: SparkSession, folder: str, root: str, abbreviations: tuple[str, ...] = ABBREVIATIONS) -> None:
    """Append the raw rows of every file to the raw store of its format, and its text
    items to the text store: sentences of text files, and the text column of the others."""
    files = list_files(spark, folder)

    def keep(items: DataFrame, fmt: str, dataset) -> None:
        rows = items.select("text", F.lit(fmt).alias("format"), dataset.alias("dataset"))
        stores.append(rows, f"{root}/text", ["format", "dataset"])

    if files.get("txt"):
        lines = read_lines(spark, files["txt"])
        stores.append(lines, f"{root}/raw/txt", ["dataset"])
        keep(lines.select(F.explode(split_sentences(F.col("value"), abbreviations)).alias("text"), "dataset"), "txt", F.col("dataset"))
    # Every other file has columns of its own.
    for fmt in ("csv", "json"):
        for path in files.get(fmt, []):
            name = path.rsplit("/", 1)[-1]
            typed = _read_csv(spark, path, True) if fmt == "csv" else _read_json(spark, path)
            raw = _read_csv(spark, path, False) if fmt == "csv" else typed
            stores.append(raw.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"), F.lit(name).alias("dataset")),
                          f"{root}/raw/{fmt}", ["dataset"])
            column = text_column(typed)
            if column is not None:
                keep(raw.select(F.col(f"`{column}`").alias("text")), fmt, F.lit(name))


def folder_report(spark: SparkSession, folder: str, words: Words, root: str, keyword: str = "service") -> DataFrame:
    """Analyse the files of ``folder`` for one keyword against the stores under ``root``.

    Returns one row per format and distinct text that holds ``keyword`` literally, with how
    often it occurs (``items``) and its scores. Raises ``KeywordError`` for a null or empty
    keyword, before anything is read.
    """
    check_keyword(keyword)
    append_folder(spark, folder, root)
    items = stores.read_store(spark, f"{root}/text", FOLDER_ITEMS).where(F.col("text").contains(keyword))
    scored = attach_scores(items, words, "text").withColumn("keyword", F.lit(keyword))
    stores.overwrite_partitions(scored, f"{root}/scored/datasets")
    columns = ", ".join(f"{c} double" for c in SCORE_COLUMNS)
    schema = T._parse_datatype_string(f"text string, format string, dataset string, {columns}, keyword string")
    stored = stores.read_store(spark, f"{root}/scored/datasets", schema, [keyword])
    tie, shown = [F.col("text").asc(), F.col("dataset").asc()], ["text", "compound_score"]
    parts = {
        "shares": report.polarity_shares(report.polarity_counts(stored)),
        "scatter": report.score_scatter(stored),
        "top_positive": report.top_positive(stored, ["keyword"], tie, shown),
        "top_negative": report.top_negative(stored, ["keyword"], tie, shown),
    }
    for name, part in parts.items():
        part.write.mode("append").parquet(f"{root}/report/{name}")
    return stored.groupBy("format", "text", *SCORE_COLUMNS).agg(F.count("*").alias("items")).select(
        "format", "text", "items", *SCORE_COLUMNS)
