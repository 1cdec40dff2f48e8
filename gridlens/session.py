"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "gridlens", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session tuned for small local runs and tests.

    AQE stays on so that shuffle partitions are coalesced and small join
    sides are broadcast from runtime sizes; the session time zone is pinned
    to UTC, although no operator depends on it.  When the process was
    launched with a master already configured (``spark-submit``), that master
    is kept and ``cores`` is ignored.
    """
    from pyspark import SparkConf

    builder = SparkSession.builder
    if not SparkConf().contains("spark.master"):
        builder = builder.master(f"local[{cores}]")
    return (
        builder
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs.

    Taken from ``gridlens.store.dir`` when set, else a ``gridlens``
    sub-folder of the checkpoint folder, else of the warehouse folder.
    Both of the latter are cluster-wide settings, never a machine-local
    temporary folder.
    """
    explicit = spark.conf.get("gridlens.store.dir", None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/gridlens"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make reliable checkpoints possible and return their folder.

    Uses the folder the session names in ``spark.checkpoint.dir``; only when
    none is set does it set one under the shared work root.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    folder = spark.conf.get("spark.checkpoint.dir", None) or f"{work_root(spark)}/checkpoints"
    sc.setCheckpointDir(folder)
    return folder
