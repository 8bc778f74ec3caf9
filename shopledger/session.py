"""Session helpers: a local session for tests and benchmarks, and the shared output folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "shopledger") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UTC, no UI.

    On a cluster, build the session with the cluster's own settings instead; every job
    here only needs `spark.checkpoint.dir` to name a folder all executors share.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    sc = spark.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir") and sc.getCheckpointDir() is None:
        # Only a local session without a configured shared folder gets a scratch one.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopledger-ck-"))
    return spark


# Stored bytes of keyed rows that a task should sort or group: Parquet packs about a million pairs of ids into them.
TASK_BYTES = 4 << 20


def fit_shuffles(spark: SparkSession, size: int) -> int:
    """Raise the session's number of shuffle partitions to suit tables of `size` stored bytes; never lower it.

    With a fixed number, what one task must sort or group would grow with the tables. Returns the number in force.
    """
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    return parts


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written tables (`spark.checkpoint.dir`)."""
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not path:
        try:
            path = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            path = None
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; it must name a folder shared by all executors")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    path = os.path.join(shared_dir(spark), "shopledger", job, uuid.uuid4().hex)
    return path


def side_by_side(spark: SparkSession, *steps: Callable) -> list:
    """The results of `steps`, whose Spark jobs run at the same time. Fails once all have ended if one of them failed.

    Small jobs leave most cores idle, so independent tables are written together.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        runs = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [run.result() for run in runs]
