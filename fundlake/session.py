"""Session settings and the shared work folder.

Jobs that write (stores, exports, spools, stream checkpoints) place their
output under the folder the cluster names in ``spark.checkpoint.dir``; that
folder is shared by every executor, so a lost executor never takes written
state with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI-safe expressions are written with
# try_* functions, and AQE re-plans joins and shuffle partition counts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
}


def build_session(master: str = "local[*]", app: str = "fundlake", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Local session for running the jobs by hand or in tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh folder of its
    own; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="fundlake-ckpt-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root}/fundlake/{purpose}-{uuid.uuid4().hex[:12]}"
    return path
