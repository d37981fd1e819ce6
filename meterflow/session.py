"""Session helpers: UTC clock, recommended settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings every job here assumes. All bucketing is done with epoch arithmetic,
# so results do not depend on the session zone, but printed timestamps do.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app: str = "meterflow", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    The master and the number of shuffle partitions stay as the cluster or
    ``spark-submit`` sets them unless they are given here.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and stream checkpoints.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage all
    executors see. Only when it is unset in local mode (local runs, tests) is a
    fresh local folder created and registered as the checkpoint dir; on a
    cluster an unset folder is an error, since executors cannot share a
    machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to storage that all executors share")
        root = tempfile.mkdtemp(prefix="meterflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder of the work root for one run of a job."""
    root = work_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def run_concurrently(tasks: Sequence[Callable[[], T]], max_workers: int | None = None) -> list[T]:
    """Run independent Spark actions from driver threads so their jobs overlap.

    Used where a job processes several tables that do not depend on each other:
    the scheduler interleaves their stages instead of leaving executors idle
    between small jobs. Results come back in task order; the first error is raised.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=max_workers or min(len(tasks), 8)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
