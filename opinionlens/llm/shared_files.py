"""Binary files in the folder that the driver and all executors share."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from opinionlens.session import new_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under ``spark.checkpoint.dir``."""
    return new_checkpoint_dir(spark, name)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"[a-zA-Z][a-zA-Z0-9+.-]*:", path):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return fs.LocalFileSystem(), path


def create(folder: str, stem: str, suffix: str):
    """Open a new file for writing; returns its path and stream.

    Every attempt of a task gets a name of its own. Readers follow the paths that
    successful tasks returned, so leftovers of lost attempts are never read.
    """
    path = f"{folder}/{stem}-{uuid.uuid4().hex}{suffix}"
    filesystem, local = _open(path)
    filesystem.create_dir(local.rsplit("/", 1)[0], recursive=True)
    return path, filesystem.open_output_stream(local, compression=None)


def open_read(path: str):
    """Open a file for random access."""
    filesystem, local = _open(path)
    return filesystem.open_input_file(local)
