"""Session settings every job relies on, and the shared work folder for durable output."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings the jobs need for correct results (UTC times) and for a plan that adapts to
# the data at run time (AQE coalescing and skew splitting).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to a session that may have been built elsewhere."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and durable intermediate tables.

    Read from the session: ``spark.checkpoint.dir``, else the SparkContext checkpoint folder,
    else a folder inside the catalog's warehouse (``spark.sql.warehouse.dir``), which a cluster
    also places on shared storage. Jobs never pick a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_velostream_checkpoints"
    return root.rstrip("/")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared checkpoint root when the context has no folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of ``job`` (outputs, state, offsets)."""
    return f"{checkpoint_root(spark)}/velostream/{job}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique name, so concurrent runs never share a view or table."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
