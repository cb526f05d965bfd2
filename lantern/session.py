"""Session settings and the shared work folder.

Every job in this library reads its inputs from paths it is given and writes
its outputs under a *work folder*. On a cluster the work folder must live on
shared storage, so it is taken from the session's ``spark.checkpoint.dir``
(or ``spark.lantern.workdir`` when set). Only a local session without either
setting gets a private folder of its own, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORKDIR_CONF = "spark.lantern.workdir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC.

    Hour and month truncation, ``to_date`` and timestamp text all follow the
    session zone; every time in the trip and sensor data is UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their outputs."""
    root = spark.conf.get(WORKDIR_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if ckpt:
        return ckpt.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or {WORKDIR_CONF}) to a shared folder; "
            "jobs write their outputs and checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="lantern-")
    spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    spark.conf.set(WORKDIR_CONF, root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused by another run."""
    return f"{work_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "lantern", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (tests, benchmarks)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.streaming.noDataMicroBatches.enabled", "false")
        .getOrCreate()
    )
