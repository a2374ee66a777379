"""Uploaded files read straight from a folder, in the shape of the uploads table.

Each file becomes one row: ``upload_id`` (a stable 64-bit hash of its path),
``file_name`` (the last path segment), ``uploaded_at`` (the file's modification
time), ``keyword`` (given by the caller) and ``content`` (the whole file as text).
Every upload job then runs on real files unchanged. Files are read whole, one
task per file, with Spark's text source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionlens.sources.tables import UPLOADS


def read_upload_files(spark: SparkSession, path: str, keyword: str,
                      recursive: bool = True) -> DataFrame:
    """The files under ``path`` as upload rows carrying ``keyword``."""
    content = (
        spark.read.option("recursiveFileLookup", str(recursive).lower())
        .text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_modification_time").alias("mtime"),
                F.col("value").alias("content"))
    )
    return content.select(
        F.xxhash64("path").alias("upload_id"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("mtime").alias("uploaded_at"),
        F.lit(keyword).alias("keyword"),
        "content",
    ).select(*[F.col(f.name).cast(f.dataType) for f in UPLOADS.fields])
