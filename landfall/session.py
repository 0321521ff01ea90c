"""Session helpers: a recommended session and run-scoped output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # All timestamps of the item master are zoneless; keep any zone-aware
    # conversion from shifting them.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "landfall", **conf: str) -> SparkSession:
    """Create (or get) a session with the settings this library is tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every job writes its snapshots, staged targets, ledgers and streaming
    checkpoints below this folder, so executors on any host can read them and a
    lost executor never takes written data with it.  Only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="landfall-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/landfall/{name}-{uuid.uuid4().hex}"


def stage(spark: SparkSession, df, name: str):
    """Write ``df`` once as Parquet below the shared root and read it back.

    Used where a costly intermediate result feeds several branches of a plan:
    the written table cuts the lineage, so the work runs once and a lost executor
    never forces it to be recomputed.
    """
    path = run_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
