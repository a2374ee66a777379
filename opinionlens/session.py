"""Session-level settings the library reads: where stores and checkpoints live.

The caller owns the SparkSession. The library never sets cluster settings; it only
reads them. Stores are written under ``spark.opinionlens.store.dir`` when set,
otherwise under ``<spark.sql.warehouse.dir>/opinionlens``. Lineage cuts and
streaming checkpoints go under the folder named by ``spark.checkpoint.dir`` (or
the SparkContext checkpoint folder), which on a cluster is shared storage.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

STORE_DIR_CONF = "spark.opinionlens.store.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def store_root(spark: SparkSession) -> str:
    """Root folder for the raw, text and scored stores."""
    root = _conf(spark, STORE_DIR_CONF)
    if root:
        return root.rstrip("/")
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return warehouse.rstrip("/") + "/opinionlens"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, as the cluster names it in
    ``spark.checkpoint.dir``; when that is unset, a folder under the store root,
    which lives in the session's warehouse (shared table storage)."""
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = store_root(spark) + "/checkpoints"
    return root.rstrip("/")


def run_id(name: str) -> str:
    """A fresh, sortable folder name for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def new_store_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own under the store root for one run of job ``name``."""
    return f"{store_root(spark)}/runs/{run_id(name)}"


def new_checkpoint_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/opinionlens/{run_id(name)}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame.

    Uses a reliable checkpoint, which survives the loss of executors, so long
    iterative plans do not grow without bound.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
