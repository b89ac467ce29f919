"""Session settings the jobs rely on."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Reliable checkpoints go to the shared folder the session names in spark.checkpoint.dir.

    The folder must be visible to every executor (a distributed file system on
    a cluster); a session that names none is an error rather than a silent
    fall-back to a machine-local folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(configured)


def together(*jobs: Callable[[], object]) -> list:
    """Run jobs that don't need each other at the same time; returns their results in order.

    A job on small tables leaves most of a cluster idle, so the times of
    several need not add up. If one fails, its error is raised after the
    others have ended.
    """
    with ThreadPoolExecutor(len(jobs)) as threads:
        running = [threads.submit(inheritable_thread_target(job)) for job in jobs]
    return [job.result() for job in running]
