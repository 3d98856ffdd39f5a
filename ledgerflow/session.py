"""Spark session settings and the shared working folder of the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every ledgerflow job relies on: adaptive execution re-plans joins
# from runtime sizes (broadcast only below the threshold, split skewed
# partitions); runtime Bloom filters let a small request table prune a large
# ledger before a shuffle join; dates are interpreted in UTC.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "ledgerflow",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the job settings applied.

    On a cluster pass ``checkpoint_dir`` (or set ``spark.checkpoint.dir``):
    jobs write intermediate and output tables below it, so it must be a
    folder every executor can reach.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder
    is made and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="ledgerflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_location(spark: SparkSession, job: str) -> str:
    """A fresh, never used location below the shared folder for one job run."""
    return f"{shared_dir(spark)}/ledgerflow/{job}/{uuid.uuid4().hex}"
