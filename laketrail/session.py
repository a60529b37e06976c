"""Session helpers: shared work folders, the session time zone."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

def use_utc(spark: SparkSession) -> None:
    """Evaluate timestamps, dates and epoch arithmetic in UTC.

    The trip feeds store UTC instants; clock values, days and months are
    only meaningful when the session zone is UTC as well.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Return the folder every executor can reach for intermediate tables.

    This is the session's ``spark.checkpoint.dir`` or the checkpoint folder
    set on the context.  When neither is set, a local session gets a fresh
    local folder; a cluster, whose executors couldn't see it, gets an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = _context(spark)
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="laketrail-"))
    return context.getCheckpointDir().rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def application_id(spark: SparkSession) -> str:
    """An identifier of the running Spark application."""
    context = _context(spark)
    if context is not None:
        return context.applicationId
    return spark.conf.get("spark.app.id", None) or spark.conf.get("spark.app.name", "app")


def parallelism(spark: SparkSession) -> int:
    """Cores available to the application (default parallelism)."""
    context = _context(spark)
    if context is not None:
        return int(context.defaultParallelism)
    return int(spark.conf.get("spark.default.parallelism", "8"))


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
