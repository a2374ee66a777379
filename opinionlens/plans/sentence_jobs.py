"""Sentence splitting with abbreviations learned from the uploads, saved for later jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinionlens.operators.abbreviations import learn_abbreviations
from opinionlens.session import new_store_dir
from opinionlens.sources import tables
from opinionlens.sources import uploads as up


def save_abbreviations(texts: DataFrame, path: str, text_col: str = "text") -> None:
    """Learn the abbreviations of ``texts`` and write them to the new folder ``path``."""
    learn_abbreviations(texts, text_col).write.parquet(path)


def load_abbreviations(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Saved abbreviations, for the ``abbreviations`` of the splitter and the upload jobs.

    Each counts in lower case and with a capital first letter. Long words never score as
    abbreviations, so the list stays small.
    """
    words = {r.word for r in spark.read.parquet(path).select("word").collect()}
    return tuple(sorted(words | {w[0].upper() + w[1:] for w in words}))


def trained_sentence_split(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Sentences of every plain-text upload, split with abbreviations learned from the same lines."""
    lines = up.text_lines(up.route(tables.uploads(spark, data_dir)))
    path = (store_dir or new_store_dir(spark, "sentence_split")) + "/models/abbreviations"
    save_abbreviations(lines, path, "value")
    return up.sentences(lines, load_abbreviations(spark, path))
